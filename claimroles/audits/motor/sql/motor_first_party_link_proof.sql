SELECT x.kind, role, count(*) AS loaded_rows,
       count(p.exposures) FILTER (exposure_id IS NULL) AS blank_links,
       count(exposure_id) FILTER (e.kind IS DISTINCT FROM x.kind) AS other_kind_links
FROM motor_roles
JOIN motor_expected_first_party_roles x USING (header_id, role)
LEFT JOIN motor_first_party_profile p USING (claim_id, kind)
LEFT JOIN classed_motor_exposures e USING (exposure_id)
GROUP BY ALL
