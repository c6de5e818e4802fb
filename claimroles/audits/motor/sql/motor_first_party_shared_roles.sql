SELECT origin, role, count(*) AS shared_groups
FROM shared_role_groups
JOIN classed_motor_exposures USING (exposure_id)
WHERE product = 'motor' AND kind IS NOT NULL
GROUP BY ALL
