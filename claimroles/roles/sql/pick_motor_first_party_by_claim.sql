SELECT claim_id,
       min(exposure_id) FILTER (kind = 'AD') AS ad_exposure_id,
       min(exposure_id) FILTER (kind = 'PA') AS pa_exposure_id
FROM classed_motor_exposures
WHERE kind IS NOT NULL
GROUP BY claim_id
