WITH hire AS (
    SELECT case_id, list(exposure_id) AS exposure_ids, list(incident_id) AS incident_ids,
           array_to_string(list_sort(list(
               exposure_id || coalesce(' on incident ' || incident_id, ' with no incident')
           )), ' | ') AS evidence
    FROM motor_hire_exposures
    GROUP BY case_id
)
SELECT claim_ref, root_case_id, case_id, role, claim_contact_id, header_id, exposure_id,
       incident_id, evidence
FROM motor_roles
JOIN hire USING (case_id)
JOIN claim_keys_of_claim_contacts USING (claim_contact_id)
WHERE role_code = 'hirecompany_adm'
  AND list_contains(exposure_ids, exposure_id) IS NOT TRUE
  AND list_contains(incident_ids, incident_id) IS NOT TRUE
