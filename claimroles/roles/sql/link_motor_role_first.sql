SELECT product, claim_id, claim_contact_id, header_id, claim_ref, role,
       if(wants_exposure,
          CASE
              WHEN is_vehicle_role THEN vehicle_exposure_id
              WHEN keyword = 'THIRDPARTY' THEN tp_exposure_id
              WHEN keyword = 'ANCILLARY' THEN pa_exposure_id
              WHEN keyword = 'MOTOR AD' THEN ad_exposure_id
          END, NULL) AS exposure_id,
       if(wants_incident, if(is_vehicle_role, vehicle_incident_id, tp_incident_id), NULL)
           AS incident_id,
       policy_id
FROM link_requests
LEFT JOIN pick_motor_incident_independent USING (case_id)
LEFT JOIN pick_motor_first_party_by_claim USING (claim_id)
WHERE product = 'motor'
