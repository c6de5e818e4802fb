SELECT rule_key, case_flow, incident_type
FROM code_lists
WHERE lower(rtrim(list_name, ' ')) = 'exposure_rule'
  AND upper(rtrim(case_flow, ' ')) = 'GW MOTOR TP'
