SELECT claim_id, kind, count(*) AS exposures, min(exposure_id) AS lowest_exposure_id,
       array_to_string(list_sort(list(origin || ' exposure ' || exposure_id)), ' | ') AS evidence
FROM classed_motor_exposures
WHERE kind IS NOT NULL
GROUP BY claim_id, kind
