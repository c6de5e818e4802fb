SELECT incident_id, subtype
FROM incidents
WHERE left(incident_id, 6) IN ('mig:HH', 'mig:hh')
ORDER BY incident_id, subtype NULLS FIRST
LIMIT 20
