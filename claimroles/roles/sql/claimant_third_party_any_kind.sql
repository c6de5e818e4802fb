SELECT product, claim_id, claim_contact_id, contact_id, header_id, claim_ref,
       'claimant' AS role, exposure_id
FROM (SELECT DISTINCT product, claim_contact_id, contact_id, header_id
      FROM claim_parties WHERE is_third_party)
JOIN headers USING (header_id)
JOIN referenced_losses USING (product, case_id)
WHERE loss_party = 'third_party'
