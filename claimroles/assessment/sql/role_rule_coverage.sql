WITH used AS (
    SELECT lower(rtrim(product, ' ')) AS product, header_type_code, link_type_code,
           count(*) AS contact_rows, count(DISTINCT root_case_id) AS root_cases
    FROM contacts
    GROUP BY ALL
),
mapped AS (
    SELECT lower(rtrim(product, ' ')) AS product, header_type_code, link_type_code,
           count(*) AS rule_rows, count(*) - count(coverable_type) AS default_rules
    FROM role_rules
    GROUP BY ALL
)
SELECT product, header_type_code, link_type_code,
       coalesce(u.contact_rows, 0) AS contact_rows, coalesce(u.root_cases, 0) AS root_cases,
       coalesce(m.rule_rows, 0) AS rule_rows, coalesce(m.default_rules, 0) AS default_rules,
       CASE
           WHEN m.rule_rows IS NULL THEN 'unmapped'
           WHEN u.contact_rows IS NULL THEN 'unused'
           WHEN m.default_rules = 0 THEN 'specific_only'
           ELSE 'mapped'
       END AS status
FROM used u
FULL JOIN mapped m USING (product, header_type_code, link_type_code)
WHERE product IN ('motor', 'household') AND header_type_code IS NOT NULL
  AND link_type_code IS NOT NULL
