SELECT kind, role, count(*) AS role_rows, count(DISTINCT claim_ref) AS claims
FROM motor_expected_first_party_roles
ANTI JOIN motor_first_party_profile USING (claim_id, kind)
GROUP BY ALL
