-- The matched rules with their flags, hint and kind of role read.
SELECT product, claim_id, claim_contact_id, header_id, claim_ref, case_id, role,
       if(lower(rtrim(link_policy, ' ')) = 'yes', claim_id, NULL) AS policy_id,
       lower(rtrim(link_exposure, ' ')) = 'yes' AS wants_exposure,
       lower(rtrim(link_incident, ' ')) = 'yes' AS wants_incident,
       list_filter(['THIRDPARTY', 'ANCILLARY', 'MOTOR AD'],
                   lambda keyword: contains(upper(exposure_hint), keyword))[1] AS keyword,
       lower(rtrim(role, ' ')) IN ('thirdparty_adm', 'tpinsurer_adm', 'recoveryagent')
           OR (product = 'motor' AND lower(rtrim(role, ' ')) IN ('repairshop', 'hirecompany_adm'))
           AS is_vehicle_role
FROM match_role_rules
