SELECT k.claim_ref, k.root_case_id, hire.case_id, exposure_id, hire.incident_id
FROM motor_hire_exposures hire
ANTI JOIN (SELECT case_id FROM motor_contacts_with_rules JOIN headers USING (header_id)
           WHERE role_code = 'hirecompany_adm') USING (case_id)
JOIN exposures_motor USING (exposure_id)
JOIN claims k USING (claim_id)
