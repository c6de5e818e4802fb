WITH holders AS (
    SELECT incident_id, role, count(DISTINCT claim_contact_id) AS holder_count,
           min(claim_id) AS claim_id,
           string_agg(claim_contact_id, ', ' ORDER BY claim_contact_id) AS claim_contact_ids
    FROM (SELECT DISTINCT incident_id, role, claim_contact_id FROM motor_roles
          WHERE role_code IN ('recoveryagent', 'tpinsurer_adm'))
    JOIN claim_contacts USING (claim_contact_id)
    GROUP BY ALL
)
SELECT claim_ref, root_case_id, incident_id,
       (SELECT min(incident_type) FROM exposures_motor e WHERE e.incident_id = h.incident_id)
           AS incident_type,
       role, holder_count AS claim_contacts, claim_contact_ids
FROM holders h
JOIN claims USING (claim_id)
WHERE incident_id IS NOT NULL AND holder_count > 1
