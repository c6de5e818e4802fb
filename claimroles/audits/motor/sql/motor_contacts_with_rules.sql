-- Each motor contact row beside each motor rule for its type codes, whatever the coverable type.
SELECT c.contact_id, c.header_id, c.root_case_id, header_type_code, link_type_code, r.role,
       lower(rtrim(r.role, ' ')) AS role_code,
       role_code IN ('repairshop', 'hirecompany_adm', 'thirdparty_adm', 'tpinsurer_adm',
                     'recoveryagent') AS is_vehicle_role,
       lower(rtrim(r.link_exposure, ' ')) = 'yes' AS wants_exposure,
       lower(rtrim(r.link_incident, ' ')) = 'yes' AS wants_incident,
       list_filter(['THIRDPARTY', 'ANCILLARY', 'MOTOR AD'],
                   lambda keyword: contains(upper(r.exposure_hint), keyword))[1] AS keyword
FROM contacts c
JOIN role_rules r USING (header_type_code, link_type_code)
WHERE lower(rtrim(c.product, ' ')) = 'motor' AND lower(rtrim(r.product, ' ')) = 'motor'
