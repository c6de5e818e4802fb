SELECT role, claim_contact_id, header_id, exposure_id, incident_id,
       case_id, root_case_id, case_type,
       coalesce(p.exposures, 0) AS exposures, coalesce(p.incidents, 0) AS incidents,
       coalesce(p.vehicle_incidents, 0) AS vehicle_incidents,
       CASE
           WHEN p.vehicle_incidents > 0 THEN 'OK'
           WHEN p.incidents > 0 THEN 'P3'
           WHEN p.exposures > 0 THEN 'P2'
           ELSE 'P1'
       END AS situation
FROM decode_role_headers
LEFT JOIN hh_third_party_cases USING (case_id)
LEFT JOIN hh_case_profile p USING (case_id)
WHERE product = 'household' AND header_known
  AND lower(rtrim(role, ' ')) IN ('thirdparty_adm', 'tpinsurer_adm', 'recoveryagent')
