SELECT DISTINCT exposure_id, role, g.claim_contacts, claim_contact_id, header_id, claim_id
FROM motor_roles
JOIN shared_role_groups g USING (product, exposure_id, role)
JOIN claim_contacts USING (claim_contact_id)
