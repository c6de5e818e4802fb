WITH members AS (
    SELECT DISTINCT exposure_id, role, g.claim_contacts, claim_contact_id, case_id, claim_id
    FROM decode_role_headers
    JOIN shared_role_groups g USING (product, exposure_id, role)
    JOIN claim_contacts USING (claim_contact_id)
    WHERE product = 'household'
)
SELECT claim_ref, root_case_id, exposure_id, role, claim_contacts,
       string_agg(claim_contact_id, ', ' ORDER BY claim_contact_id) AS claim_contact_ids,
       string_agg(case_id::VARCHAR, ', ' ORDER BY case_id::VARCHAR) AS case_ids
FROM members
JOIN claims USING (claim_id)
GROUP BY ALL
