SELECT DISTINCT case_id, exposure_id, incident_id, subtype
FROM exposures_household
LEFT JOIN incidents USING (incident_id)
WHERE case_id IS NOT NULL
