SELECT claim_id, min(exposure_id) AS exposure_id, min(incident_id) AS incident_id
FROM exposures_household
WHERE lower(rtrim(loss_party, ' ')) = 'insured'
GROUP BY claim_id
