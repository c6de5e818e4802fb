SELECT DISTINCT claim_id, claim_ref, root_case_id, case_id, header_id,
       c.header_type_code, link_type_code, role
FROM motor_contacts_with_rules c
JOIN motor_claims USING (root_case_id)
SEMI JOIN claim_contacts USING (contact_id, claim_id)
LEFT JOIN headers USING (header_id)
WHERE is_vehicle_role AND wants_incident
