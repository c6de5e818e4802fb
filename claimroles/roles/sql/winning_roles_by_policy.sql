-- The one candidate that each policy keeps per assignment.
SELECT DISTINCT ON (linking_policy, claim_contact_id, role,
                    nullif(policy_id, ''), nullif(exposure_id, ''), nullif(incident_id, '')) *
FROM candidate_roles_by_policy
ORDER BY header_id NULLS LAST, claim_ref NULLS LAST, product,
         policy_id NULLS LAST, exposure_id NULLS LAST, incident_id NULLS LAST
