WITH held AS (
    SELECT claim_id, count(*) AS role_rows,
           bool_or(lower(rtrim(role, ' ')) = 'insured') AS has_insured,
           bool_or(lower(rtrim(role, ' ')) = 'reporter') AS has_reporter,
           count(incident_id) FILTER (incident_id NOT IN (SELECT incident_id FROM incidents))
               AS orphan_roles
    FROM load_contact_roles
    JOIN (SELECT DISTINCT claim_contact_id, claim_id FROM claim_contacts) USING (claim_contact_id)
    GROUP BY claim_id
),
losses AS (
    SELECT claim_id, count(*) AS exposures,
           count(*) FILTER ((exposure_id IN (
               SELECT exposure_id FROM load_contact_roles WHERE lower(rtrim(role, ' ')) = 'claimant'
           )) IS NOT TRUE) AS without_claimant
    FROM (SELECT claim_id, exposure_id FROM exposures_motor
          UNION SELECT claim_id, exposure_id FROM exposures_household)
    GROUP BY claim_id
),
facts AS (
    SELECT DISTINCT claim_id, coalesce(role_rows, 0) AS role_rows,
           has_insured IS TRUE AS has_insured, has_reporter IS TRUE AS has_reporter,
           coalesce(orphan_roles, 0) AS orphan_roles, coalesce(exposures, 0) AS exposures,
           coalesce(without_claimant, 0) AS without_claimant
    FROM claims
    LEFT JOIN held USING (claim_id)
    LEFT JOIN losses USING (claim_id)
    WHERE lower(rtrim(product, ' ')) IN ('motor', 'household')
)
SELECT *, has_insured AND has_reporter AND orphan_roles = 0 AND without_claimant = 0 AS ready
FROM facts
