SELECT case_id, exposure_id, origin, incident_id, incident_type,
       CASE
           WHEN exposure_id IS NULL THEN 'no_exposure'
           WHEN incident_id IS NULL THEN 'no_incident'
           WHEN incident_type IS NULL THEN 'no_type'
       END AS gap
FROM (SELECT DISTINCT case_id FROM motor_third_party_cases WHERE case_id IS NOT NULL)
LEFT JOIN (SELECT * FROM classed_motor_exposures WHERE is_tp) USING (case_id)
