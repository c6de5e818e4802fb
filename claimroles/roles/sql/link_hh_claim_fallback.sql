SELECT product, claim_id, claim_contact_id, header_id, claim_ref, role,
       if(wants_exposure, coalesce(own.exposure_id, claim.exposure_id), NULL) AS exposure_id,
       if(wants_incident, coalesce(own.incident_id, claim.incident_id), NULL) AS incident_id,
       policy_id
FROM link_requests
LEFT JOIN pick_hh_by_case own USING (case_id)
LEFT JOIN pick_hh_by_claim claim USING (claim_id)
WHERE product = 'household'
