SELECT role, situation, count(*) AS role_rows, count(DISTINCT case_id) AS cases
FROM hh_vehicle_situations
GROUP BY ALL
