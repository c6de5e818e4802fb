SELECT role, count(*) AS shared_groups, sum(claim_contacts)::BIGINT AS claim_contacts
FROM shared_role_groups
WHERE product = 'household'
GROUP BY role
