SELECT role, problem, count(*) AS role_rows, count(DISTINCT claim_ref) AS claims,
       count(DISTINCT case_id) AS cases
FROM motor_vehicle_gaps
GROUP BY ALL
