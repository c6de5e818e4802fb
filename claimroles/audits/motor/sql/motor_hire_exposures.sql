SELECT DISTINCT case_id, exposure_id, incident_id
FROM classed_motor_exposures
WHERE origin_code = 'TP_HIRE'
