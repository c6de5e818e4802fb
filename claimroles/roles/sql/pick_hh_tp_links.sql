SELECT case_id, count(*) AS exposure_rows, min(e.exposure_id) AS exposure_id,
       first(e.incident_id ORDER BY e.exposure_id, e.incident_id NULLS LAST) AS incident_id,
       first(e.exposure_id ORDER BY e.incident_id, e.exposure_id) FILTER (is_vehicle)
           AS vehicle_exposure_id,
       min(e.incident_id) FILTER (is_vehicle) AS vehicle_incident_id
FROM classed_household_exposures e
WHERE starts_with(e.exposure_id, 'mig:hhtp')
GROUP BY case_id
