-- The target's rows under each linking policy.
WITH pieces AS (
    SELECT *, if(product = 'motor', 'mig:motorccr', 'mig:hhccr') AS prefix,
           if(product = 'motor', replace(exposure_id, 'mig:motor_', ''),
              regexp_replace(exposure_id, 'mig:hh(b|c|tp)', '\1', 'g')) AS short_exposure_id,
           if(lower(rtrim(role, ' ')) = 'claimant', 'claimant_' || short_exposure_id, role) AS tail
    FROM winning_roles_by_policy
)
SELECT linking_policy, left(prefix || header_id || '_' || tail, 64) AS role_id, claim_ref,
       1 AS active, claim_contact_id, exposure_id, incident_id, policy_id, role
FROM pieces
