SELECT p.product, p.claim_id, p.claim_contact_id, p.contact_id, p.header_id, p.root_case_id,
       p.claim_ref, p.header_type_code,
       (SELECT min(label) FROM code_lists
        WHERE lower(rtrim(list_name, ' ')) = 'header_type' AND type_code = h.header_type_code)
           AS header_label,
       p.link_type_code,
       (SELECT min(label) FROM code_lists
        WHERE lower(rtrim(list_name, ' ')) = 'link_type' AND type_code = p.link_type_code)
           AS link_label,
       u.coverable_type, h.case_id
FROM claim_parties p
LEFT JOIN selected_risks USING (root_case_id)
LEFT JOIN risk_units u USING (policy_key, risk_id)
LEFT JOIN headers h USING (header_id)
