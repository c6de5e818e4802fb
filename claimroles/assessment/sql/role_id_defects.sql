SELECT role_id, claim_contact_id, role, policy_id, exposure_id, incident_id,
       if(role_id IS NULL, 'missing', if(rows_with_id > 1, 'shared', 'at_limit')) AS defect,
       rows_with_id
FROM (SELECT *, nullif(count(role_id) OVER (PARTITION BY role_id), 0) AS rows_with_id
      FROM load_contact_roles)
WHERE role_id IS NULL OR rows_with_id > 1 OR length(role_id) = 64
