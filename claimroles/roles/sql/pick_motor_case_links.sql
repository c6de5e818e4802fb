WITH firsts AS (
    SELECT case_id,
           min(exposure_id) FILTER (is_tp) AS tp_exposure_id,
           min(incident_id) FILTER (is_tp AND is_vehicle) AS vehicle_incident_id,
           min(exposure_id) FILTER (origin_code = 'AD') AS ad_exposure_id,
           min(exposure_id) FILTER (origin_code = 'PA') AS pa_exposure_id
    FROM classed_motor_exposures
    WHERE case_id IS NOT NULL AND (is_tp OR origin_code IN ('AD', 'PA'))
    GROUP BY case_id
)
SELECT case_id, tp_exposure_id,
       (SELECT min(e.incident_id) FROM classed_motor_exposures e
        WHERE e.is_tp AND e.case_id = f.case_id AND e.exposure_id = f.tp_exposure_id)
           AS tp_incident_id,
       (SELECT e.exposure_id FROM classed_motor_exposures e
        WHERE e.is_tp AND e.case_id = f.case_id AND e.incident_id = f.vehicle_incident_id
        ORDER BY e.origin_code <> 'TP_VEH', e.exposure_id LIMIT 1) AS vehicle_exposure_id,
       vehicle_incident_id, ad_exposure_id, pa_exposure_id
FROM firsts f
