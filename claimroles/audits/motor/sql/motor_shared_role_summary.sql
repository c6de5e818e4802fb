SELECT role, count(*) AS shared_groups, count(DISTINCT exposure_id) AS exposures
FROM shared_role_groups
WHERE product = 'motor'
GROUP BY role
