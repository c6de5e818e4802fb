SELECT DISTINCT * EXCLUDE (linking_policy)
FROM candidate_roles_by_policy
WHERE linking_policy = 'own_case'
