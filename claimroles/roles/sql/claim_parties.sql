-- Each contact row with each claim and claim contact that it matches.
SELECT c.* REPLACE (lower(rtrim(c.product, ' ')) AS product), k.claim_id, cc.claim_contact_id,
       (lower(rtrim(c.product, ' ')) = 'motor' AND c.header_type_code = 44)
           OR (lower(rtrim(c.product, ' ')) = 'household' AND c.header_type_code = 113)
           AS is_policyholder,
       (lower(rtrim(c.product, ' ')) = 'motor' AND c.header_type_code = 55)
           OR (lower(rtrim(c.product, ' ')) = 'household' AND c.header_type_code = 127)
           AS is_third_party
FROM contacts c
JOIN claims k
  ON k.root_case_id = c.root_case_id
 AND lower(rtrim(k.product, ' ')) = lower(rtrim(c.product, ' '))
JOIN claim_contacts cc ON cc.contact_id = c.contact_id AND cc.claim_id = k.claim_id
WHERE lower(rtrim(c.product, ' ')) IN ('motor', 'household')
