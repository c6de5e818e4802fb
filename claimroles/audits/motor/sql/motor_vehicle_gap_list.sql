SELECT claim_ref, root_case_id, case_id, role, count(*) AS contacts,
       string_agg(header_id::VARCHAR, ', ' ORDER BY header_id::VARCHAR) AS header_ids,
       problem, evidence
FROM motor_vehicle_gaps
JOIN motor_case_profile USING (case_id)
WHERE problem = 'P3'
GROUP BY ALL
