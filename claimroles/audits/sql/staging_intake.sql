-- Each table is turned into one row per cell. An empty table is beyond this statement.
WITH cells AS (
    SELECT 'claims' AS table_name, to_json(t) AS cell FROM claims t
    UNION ALL SELECT 'contacts', to_json(t) FROM contacts t
    UNION ALL SELECT 'claim_contacts', to_json(t) FROM claim_contacts t
    UNION ALL SELECT 'headers', to_json(t) FROM headers t
    UNION ALL SELECT 'exposures_motor', to_json(t) FROM exposures_motor t
    UNION ALL SELECT 'exposures_household', to_json(t) FROM exposures_household t
    UNION ALL SELECT 'incidents', to_json(t) FROM incidents t
    UNION ALL SELECT 'selected_risks', to_json(t) FROM selected_risks t
    UNION ALL SELECT 'risk_units', to_json(t) FROM risk_units t
    UNION ALL SELECT 'case_records', to_json(t) FROM case_records t
    UNION ALL SELECT 'role_rules', to_json(t) FROM role_rules t
    UNION ALL SELECT 'code_lists', to_json(t) FROM code_lists t
)
SELECT table_name, entry.key AS column_name, count(*) AS row_count,
       count(*) FILTER (entry.value IS NULL) AS null_count,
       count(*) FILTER (rtrim(entry.value, ' ') = '') AS blank_count
FROM (SELECT table_name, unnest(map_entries(cell::MAP(VARCHAR, VARCHAR))) AS entry FROM cells)
GROUP BY ALL
