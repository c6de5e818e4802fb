WITH holders AS (
    SELECT exposure_id, role, claim_contacts, min(claim_id) AS claim_id,
           string_agg(claim_contact_id, ', ' ORDER BY claim_contact_id) AS claim_contact_ids,
           string_agg(header_id::VARCHAR, ', ' ORDER BY header_id::VARCHAR) AS header_ids
    FROM motor_shared_role_members
    WHERE lower(rtrim(role, ' ')) = 'hirecompany_adm'
    GROUP BY ALL
)
SELECT k.claim_ref, k.root_case_id, origin, case_id, exposure_id, incident_id, role,
       claim_contacts, claim_contact_ids, header_ids
FROM holders
JOIN claims k USING (claim_id)
LEFT JOIN exposures_motor USING (exposure_id)
