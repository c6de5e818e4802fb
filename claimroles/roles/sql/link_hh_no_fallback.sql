SELECT product, claim_id, claim_contact_id, header_id, claim_ref, role,
       if(wants_exposure, if(is_vehicle_role, own.vehicle_exposure_id, own.exposure_id), NULL)
           AS exposure_id,
       if(wants_incident, if(is_vehicle_role, own.vehicle_incident_id, own.incident_id), NULL)
           AS incident_id,
       policy_id
FROM link_requests
LEFT JOIN pick_hh_by_case own USING (case_id)
WHERE product = 'household'
