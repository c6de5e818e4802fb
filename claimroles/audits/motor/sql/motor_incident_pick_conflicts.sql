SELECT own.case_id, own.tp_exposure_id AS exposure_id, own.tp_incident_id AS own_incident_id,
       free.tp_incident_id AS independent_incident_id, min(e.exposure_id) AS sibling_exposure_id
FROM pick_motor_case_links own
JOIN pick_motor_incident_independent free USING (case_id)
JOIN classed_motor_exposures e
  ON e.is_tp AND e.case_id = own.case_id AND e.incident_id = free.tp_incident_id
WHERE free.tp_incident_id IS DISTINCT FROM own.tp_incident_id
GROUP BY ALL
