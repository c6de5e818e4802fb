SELECT kind, count(DISTINCT claim_id) AS claims
FROM motor_expected_first_party_roles
JOIN motor_first_party_profile USING (claim_id, kind)
WHERE exposures > 1
GROUP BY kind
