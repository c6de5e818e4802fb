SELECT p.case_id, p.tp_exposure_id, min(e.incident_id) AS tp_incident_id,
       p.vehicle_exposure_id, p.vehicle_incident_id
FROM pick_motor_case_links p
JOIN classed_motor_exposures e ON e.case_id = p.case_id AND e.is_tp
GROUP BY ALL
