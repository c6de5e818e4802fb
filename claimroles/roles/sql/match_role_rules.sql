-- Candidates are ranked per base row, specific before default, and all of the best rank stay.
SELECT b.product, b.claim_id, b.claim_contact_id, b.header_id, b.claim_ref, b.case_id,
       b.header_type_code, b.link_type_code, b.coverable_type,
       r.role, r.link_policy, r.link_exposure, r.link_incident, r.exposure_hint
FROM (SELECT *, row_number() OVER () AS base_row FROM contact_base) b
LEFT JOIN role_rules r
  ON lower(rtrim(r.product, ' ')) = b.product
 AND r.header_type_code = b.header_type_code
 AND r.link_type_code = b.link_type_code
 AND coalesce(r.coverable_type = b.coverable_type, r.coverable_type IS NULL)
QUALIFY rank() OVER (PARTITION BY b.base_row ORDER BY r.coverable_type IS NULL) = 1
