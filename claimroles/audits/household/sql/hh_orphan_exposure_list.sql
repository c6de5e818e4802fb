SELECT claim_ref, root_case_id, case_id, exposure_id, loss_party, incident_id
FROM exposures_household
ANTI JOIN incidents USING (incident_id)
LEFT JOIN claims USING (claim_id)
WHERE incident_id IS NOT NULL
