SELECT claim_ref, c.root_case_id, case_id, role, header_id, contact_id
FROM motor_contacts_with_rules c
JOIN motor_claims USING (root_case_id)
JOIN headers USING (header_id)
JOIN motor_third_party_cases USING (case_id)
ANTI JOIN motor_hire_exposures USING (case_id)
WHERE role_code = 'hirecompany_adm'
