SELECT claim_id, claim_ref, root_case_id, kind, exposures, lowest_exposure_id,
       count(DISTINCT [role]) AS role_count, string_agg(DISTINCT role, ', ' ORDER BY role) AS roles,
       evidence
FROM motor_expected_first_party_roles
JOIN motor_first_party_profile USING (claim_id, kind)
WHERE kind = 'AD' AND exposures > 1
GROUP BY ALL
