WITH numbered AS MATERIALIZED (
    SELECT *, lower(rtrim(product, ' ')) AS product_code, row_number() OVER () AS contact_row
    FROM contacts
),
paths AS MATERIALIZED (
    SELECT c.*, k.claim_id, cc.claim_contact_id, u.coverable_type, row_number() OVER () AS path
    FROM numbered c
    LEFT JOIN claims k
      ON k.root_case_id = c.root_case_id AND lower(rtrim(k.product, ' ')) = c.product_code
    LEFT JOIN claim_contacts cc ON cc.contact_id = c.contact_id AND cc.claim_id = k.claim_id
    LEFT JOIN selected_risks s ON s.root_case_id = c.root_case_id
    LEFT JOIN risk_units u USING (policy_key, risk_id)
),
taken AS (
    SELECT p.*, r.product AS rule_product, r.role
    FROM paths p
    LEFT JOIN role_rules r
      ON lower(rtrim(r.product, ' ')) = p.product_code
     AND r.header_type_code = p.header_type_code
     AND r.link_type_code = p.link_type_code
     AND coalesce(r.coverable_type = p.coverable_type, r.coverable_type IS NULL)
    QUALIFY rank() OVER (PARTITION BY p.path ORDER BY r.coverable_type IS NULL) = 1
),
outcomes AS (
    SELECT product, header_type_code,
           CASE
               WHEN product_code NOT IN ('motor', 'household') THEN 'other_product'
               WHEN count(claim_id) = 0 THEN 'no_claim'
               WHEN count(claim_contact_id) = 0 THEN 'no_claim_contact'
               WHEN count(rule_product) = 0 THEN 'no_rule'
               WHEN count(role) = 0 THEN 'null_role'
               ELSE 'has_role'
           END AS outcome
    FROM taken
    GROUP BY contact_row, product, product_code, header_type_code
)
SELECT *, count(*) AS contact_rows FROM outcomes GROUP BY ALL
