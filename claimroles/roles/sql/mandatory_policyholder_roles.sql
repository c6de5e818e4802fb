WITH holders AS (
    SELECT DISTINCT product, claim_id, claim_contact_id, header_id, claim_ref
    FROM claim_parties
    WHERE is_policyholder
)
SELECT *, 'insured' AS role, claim_id AS policy_id FROM holders
UNION ALL
SELECT *, 'reporter', NULL FROM holders
