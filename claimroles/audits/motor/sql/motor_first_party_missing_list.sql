-- A claim without own damage can only have own-injury exposures to show.
SELECT claim_id, claim_ref, root_case_id, x.kind, role, count(*) AS contacts,
       string_agg(header_id::VARCHAR, ', ' ORDER BY header_id::VARCHAR) AS header_ids,
       coalesce(other.evidence, 'the claim has no first-party exposure') AS evidence
FROM motor_expected_first_party_roles x
ANTI JOIN motor_first_party_profile USING (claim_id, kind)
LEFT JOIN (SELECT claim_id, evidence FROM motor_first_party_profile) other USING (claim_id)
WHERE x.kind = 'AD'
GROUP BY ALL
