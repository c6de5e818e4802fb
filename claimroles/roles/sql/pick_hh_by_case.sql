SELECT case_id, min(e.exposure_id) AS exposure_id, min(e.incident_id) AS incident_id,
       first(e.exposure_id ORDER BY e.incident_id, e.exposure_id) FILTER (is_vehicle)
           AS vehicle_exposure_id,
       min(e.incident_id) FILTER (is_vehicle) AS vehicle_incident_id
FROM classed_household_exposures e
GROUP BY case_id
