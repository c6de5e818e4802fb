SELECT claim_ref, root_case_id, case_id, role, claim_contact_id, header_id, exposure_id, incident_id
FROM motor_hire_linked_roles
LEFT JOIN headers USING (header_id)
JOIN claim_keys_of_claim_contacts USING (claim_contact_id)
WHERE lower(rtrim(role, ' ')) <> 'hirecompany_adm'
