SELECT k.claim_ref, k.root_case_id, case_id, case_type, role, claim_contact_id, situation,
       exposure_id, incident_id, evidence
FROM hh_vehicle_situations s
LEFT JOIN hh_case_profile USING (case_id)
LEFT JOIN claims k ON k.root_case_id = s.root_case_id AND lower(rtrim(k.product, ' ')) = 'household'
WHERE situation <> 'OK'
