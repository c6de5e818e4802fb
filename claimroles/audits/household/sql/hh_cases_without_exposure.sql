SELECT claim_ref, root_case_id, case_id, case_type,
       if(lower(rtrim(case_type, ' ')) = 'rec', 'by_design', 'not_created') AS reason
FROM hh_third_party_cases
ANTI JOIN exposures_household USING (case_id)
JOIN claims USING (root_case_id)
WHERE lower(rtrim(product, ' ')) = 'household'
