SELECT x.*, if(p.exposures IS NULL, 'P1', if(p.with_incident = 0, 'P2', 'P3')) AS problem
FROM motor_expected_vehicle_roles x
SEMI JOIN motor_third_party_cases USING (case_id)
LEFT JOIN motor_case_profile p USING (case_id)
WHERE coalesce(p.on_vehicle_incident, 0) = 0
