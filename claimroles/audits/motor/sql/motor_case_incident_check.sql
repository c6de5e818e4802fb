SELECT e.case_id, e.exposure_id, e.origin, e.incident_id, e.incident_type,
       if(i.incident_id IS NOT NULL, 'found', if(e.incident_id IS NULL, 'no_incident', 'not_found'))
           AS status
FROM classed_motor_exposures e
LEFT JOIN incidents i ON i.incident_id = e.incident_id
WHERE e.is_tp AND e.case_id IS NOT NULL
