WITH ordinary AS (
    SELECT case_id, string_agg(incident_id, ', ' ORDER BY incident_id) AS vehicle_incident_ids
    FROM (SELECT DISTINCT case_id, exposure_id, incident_id
          FROM classed_motor_exposures WHERE origin_code = 'TP_VEH')
    GROUP BY case_id
)
SELECT claim_ref, root_case_id, case_id, role, claim_contact_id, incident_id, vehicle_incident_ids
FROM motor_roles
SEMI JOIN (SELECT incident_id FROM motor_hire_exposures) USING (incident_id)
JOIN ordinary USING (case_id)
JOIN claim_keys_of_claim_contacts USING (claim_contact_id)
WHERE is_vehicle_role AND role_code <> 'hirecompany_adm'
