WITH occurrences (check_name, key_value, blocks_load) AS (
    SELECT 'hh_tp_case', case_id::VARCHAR, true
    FROM exposures_household WHERE starts_with(exposure_id, 'mig:hhtp')
    UNION ALL SELECT 'motor_' || lower(origin_code) || '_case', case_id::VARCHAR, true
    FROM classed_motor_exposures WHERE origin_code IN ('AD', 'PA')
    UNION ALL SELECT 'claim', claim_id, false FROM claims
    UNION ALL SELECT 'claim_root', root_case_id::VARCHAR, false FROM claims
    UNION ALL SELECT 'claim_contact', claim_contact_id, false FROM claim_contacts
    UNION ALL SELECT 'motor_exposure', exposure_id, false FROM exposures_motor
    UNION ALL SELECT 'household_exposure', exposure_id, false FROM exposures_household
    UNION ALL SELECT 'incident', incident_id, false FROM incidents
)
SELECT check_name, key_value, count(*) AS row_count, blocks_load
FROM occurrences
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
