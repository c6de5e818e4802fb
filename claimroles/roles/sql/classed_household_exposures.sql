-- The household exposures that have a case, and whether a vehicle role may use their incident.
SELECT *, starts_with(incident_id, 'mig:HH') AND incident_id IN (
           SELECT incident_id FROM incidents WHERE lower(rtrim(subtype, ' ')) = 'vehicleincident'
       ) AS is_vehicle
FROM exposures_household
WHERE case_id IS NOT NULL
