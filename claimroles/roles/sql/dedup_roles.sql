SELECT * EXCLUDE (linking_policy) FROM winning_roles_by_policy WHERE linking_policy = 'own_case'
