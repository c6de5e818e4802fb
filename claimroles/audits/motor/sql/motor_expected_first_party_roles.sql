SELECT DISTINCT claim_id, claim_ref, root_case_id, header_id, contact_id, role,
       if(keyword = 'ANCILLARY', 'PA', 'AD') AS kind
FROM motor_contacts_with_rules
JOIN motor_claims USING (root_case_id)
SEMI JOIN claim_contacts USING (contact_id, claim_id)
WHERE wants_exposure AND keyword <> 'THIRDPARTY'
  AND (wants_incident IS FALSE OR is_vehicle_role IS FALSE)
