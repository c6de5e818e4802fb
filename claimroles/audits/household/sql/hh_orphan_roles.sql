SELECT * EXCLUDE (header_known, case_id)
FROM decode_role_headers
ANTI JOIN incidents USING (incident_id)
WHERE product = 'household' AND incident_id IS NOT NULL
