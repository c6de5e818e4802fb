SELECT claim_id, claim_ref, root_case_id FROM claims WHERE lower(rtrim(product, ' ')) = 'motor'
