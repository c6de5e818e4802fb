-- An empty table, for which the report gives zeros, is beyond this statement.
WITH uses (table_name, key_columns, named_table, key_value, found) AS (
    SELECT 'contacts', 'root_case_id', 'claims', root_case_id::VARCHAR,
           root_case_id IN (SELECT root_case_id FROM claims) FROM contacts
    UNION ALL SELECT 'contacts', 'header_id', 'headers', header_id::VARCHAR,
           header_id IN (SELECT header_id FROM headers) FROM contacts
    UNION ALL SELECT 'claim_contacts', 'claim_id', 'claims', claim_id,
           claim_id IN (SELECT claim_id FROM claims) FROM claim_contacts
    UNION ALL SELECT 'claim_contacts', 'contact_id', 'contacts', contact_id,
           contact_id IN (SELECT contact_id FROM contacts) FROM claim_contacts
    UNION ALL SELECT 'exposures_motor', 'claim_id', 'claims', claim_id,
           claim_id IN (SELECT claim_id FROM claims) FROM exposures_motor
    UNION ALL SELECT 'exposures_motor', 'incident_id', 'incidents', incident_id,
           incident_id IN (SELECT incident_id FROM incidents) FROM exposures_motor
    UNION ALL SELECT 'exposures_household', 'claim_id', 'claims', claim_id,
           claim_id IN (SELECT claim_id FROM claims) FROM exposures_household
    UNION ALL SELECT 'exposures_household', 'incident_id', 'incidents', incident_id,
           incident_id IN (SELECT incident_id FROM incidents) FROM exposures_household
    UNION ALL SELECT 'selected_risks', 'root_case_id', 'claims', root_case_id::VARCHAR,
           root_case_id IN (SELECT root_case_id FROM claims) FROM selected_risks
    UNION ALL SELECT 'selected_risks', 'policy_key, risk_id', 'risk_units',
           policy_key || '/' || risk_id,
           policy_key || '/' || risk_id IN (SELECT policy_key || '/' || risk_id FROM risk_units)
    FROM selected_risks
    UNION ALL SELECT 'case_records', 'root_case_id', 'claims', root_case_id::VARCHAR,
           root_case_id IN (SELECT root_case_id FROM claims) FROM case_records
)
SELECT table_name, key_columns, named_table, count(key_value) AS keyed_rows,
       count(key_value) FILTER (found IS NOT TRUE) AS dangling_rows,
       count(DISTINCT key_value) FILTER (found IS NOT TRUE) AS missing_keys
FROM uses
GROUP BY ALL
