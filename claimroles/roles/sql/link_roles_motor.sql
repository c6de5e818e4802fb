SELECT product, claim_id, claim_contact_id, header_id, claim_ref, role,
       if(wants_exposure,
          CASE keyword
              WHEN 'THIRDPARTY' THEN if(is_vehicle_role, vehicle_exposure_id, tp_exposure_id)
              WHEN 'ANCILLARY' THEN pa_exposure_id
              WHEN 'MOTOR AD' THEN ad_exposure_id
          END, NULL) AS exposure_id,
       if(wants_incident AND keyword = 'THIRDPARTY',
          if(is_vehicle_role, vehicle_incident_id, tp_incident_id), NULL) AS incident_id,
       policy_id
FROM link_requests
LEFT JOIN pick_motor_case_links USING (case_id)
WHERE product = 'motor'
