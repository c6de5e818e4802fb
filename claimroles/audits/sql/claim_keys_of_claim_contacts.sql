-- One row per claim_contacts row and claims row of its claim.
SELECT claim_contact_id, claim_ref, root_case_id FROM claim_contacts JOIN claims USING (claim_id)
