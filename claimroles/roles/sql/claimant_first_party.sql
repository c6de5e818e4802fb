SELECT product, claim_id, claim_contact_id, contact_id, header_id, claim_ref,
       'claimant' AS role, exposure_id
FROM (SELECT DISTINCT product, claim_id, claim_contact_id, contact_id, header_id
      FROM claim_parties WHERE is_policyholder)
JOIN referenced_losses USING (product, claim_id)
WHERE loss_party = 'insured'
