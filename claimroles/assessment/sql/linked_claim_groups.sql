WITH RECURSIVE pairs AS (
    SELECT DISTINCT cc.claim_id AS here, e.claim_id AS there
    FROM load_contact_roles
    JOIN claim_contacts cc USING (claim_contact_id)
    JOIN (SELECT claim_id, exposure_id FROM exposures_motor
          UNION SELECT claim_id, exposure_id FROM exposures_household) e USING (exposure_id)
    WHERE cc.claim_id <> e.claim_id
),
links AS (SELECT here, there FROM pairs UNION SELECT there, here FROM pairs),
reached (claim_id, source_id) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, source_id FROM reached JOIN links ON here = claim_id WHERE source_id < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT claim_id, min(source_id) AS group_id FROM reached GROUP BY claim_id)
