WITH assignments AS (
    SELECT role, list(linking_policy) AS made_by
    FROM loads_by_policy
    GROUP BY claim_contact_id, role, nullif(policy_id, ''), nullif(exposure_id, ''),
             nullif(incident_id, '')
),
sides AS (
    SELECT linking_policy, role, list_contains(made_by, 'own_case') AS own,
           list_contains(made_by, linking_policy) AS other
    FROM (SELECT *, unnest(['claim_fallback', 'vehicle_fallback', 'no_fallback']) AS linking_policy
          FROM assignments)
)
SELECT linking_policy, role, count(*) FILTER (own AND other) AS in_both,
       count(*) FILTER (NOT other) AS only_own_case, count(*) FILTER (NOT own) AS only_policy
FROM sides
WHERE own OR other
GROUP BY ALL
