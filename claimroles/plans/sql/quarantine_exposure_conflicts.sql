-- Each version of an exposure row, and whether another version contests its ID or its case.
WITH versions AS (
    SELECT 'motor' AS product, exposure_id, claim_id, claim_ref, case_id, origin, loss_party,
           incident_id, incident_type, count(*) AS copies,
           if(upper(rtrim(origin, ' ')) IN ('AD', 'PA'), upper(rtrim(origin, ' ')), NULL) AS kind
    FROM exposures_motor
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'household' AS product, exposure_id, claim_id, case_id, loss_party, incident_id,
           count(*) AS copies, if(starts_with(exposure_id, 'mig:hhtp'), 'TP', NULL) AS kind
    FROM exposures_household
    GROUP BY ALL
)
SELECT * EXCLUDE (kind),
       CASE WHEN count(*) OVER (PARTITION BY product, exposure_id) > 1 THEN 'conflicting_id'
            WHEN kind IS NOT NULL AND count(case_id) OVER (PARTITION BY kind, case_id) > 1
                THEN 'crowded_case'
            ELSE 'clean'
       END AS status
FROM versions
