SELECT product, claim_id, claim_contact_id, header_id, claim_ref, role,
       if(wants_exposure AND keyword = 'THIRDPARTY',
          if(is_vehicle_role, p.vehicle_exposure_id, p.exposure_id), NULL) AS exposure_id,
       if(wants_incident AND keyword = 'THIRDPARTY',
          if(is_vehicle_role, p.vehicle_incident_id, p.incident_id), NULL) AS incident_id,
       policy_id
FROM link_requests
LEFT JOIN pick_hh_tp_links p USING (case_id)
WHERE product = 'household'
