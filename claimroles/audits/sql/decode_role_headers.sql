WITH decoded AS (
    SELECT if(starts_with(role_id, 'mig:motorccr'), 'motor', 'household') AS product, role_id,
           claim_contact_id, role, policy_id, exposure_id, incident_id,
           try_cast(regexp_extract(role_id, '^mig:(motor|hh)ccr(-?[0-9]+)_', 2) AS BIGINT)
               AS header_id
    FROM load_contact_roles
    WHERE regexp_matches(role_id, '^mig:(motor|hh)ccr')
)
SELECT d.*, h.header_id IS NOT NULL AS header_known, h.case_id
FROM decoded d
LEFT JOIN headers h ON h.header_id = d.header_id
