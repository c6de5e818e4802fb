-- Every role that each linking policy proposes, before deduplication.
WITH proposals AS (
    SELECT 'own_case' AS used_by, * FROM link_roles_motor
    UNION ALL BY NAME SELECT 'own_case' AS used_by, * FROM link_roles_household
    UNION ALL BY NAME SELECT 'own_case' AS used_by, * FROM claimant_third_party
    UNION ALL BY NAME SELECT 'claim_fallback' AS used_by, * FROM link_hh_claim_fallback
    UNION ALL BY NAME SELECT 'vehicle_fallback' AS used_by, * FROM link_hh_vehicle_fallback
    UNION ALL BY NAME SELECT 'no_fallback' AS used_by, * FROM link_hh_no_fallback
    UNION ALL BY NAME SELECT '%fallback' AS used_by, * FROM link_motor_role_first
    UNION ALL BY NAME SELECT '%fallback' AS used_by, * FROM claimant_third_party_any_kind
    UNION ALL BY NAME SELECT '%' AS used_by, * FROM mandatory_policyholder_roles
    UNION ALL BY NAME SELECT '%' AS used_by, * FROM claimant_first_party
)
SELECT linking_policy, claim_contact_id, role, policy_id, exposure_id, incident_id,
       header_id, claim_ref, product
FROM proposals
JOIN (SELECT unnest(['own_case', 'claim_fallback', 'vehicle_fallback', 'no_fallback'])
          AS linking_policy)
  ON linking_policy LIKE used_by
WHERE role IS NOT NULL
