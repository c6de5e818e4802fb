-- The exposures of both products with the claim reference that their claimants get.
SELECT 'motor' AS product, claim_id, claim_ref, case_id, exposure_id,
       lower(rtrim(loss_party, ' ')) AS loss_party
FROM exposures_motor
UNION ALL
SELECT 'household', claim_id, claim_ref, case_id, exposure_id, lower(rtrim(loss_party, ' '))
FROM exposures_household
JOIN claims USING (claim_id)
