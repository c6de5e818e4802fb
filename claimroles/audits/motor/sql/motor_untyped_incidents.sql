SELECT origin, count(*) AS exposures
FROM exposures_motor
WHERE incident_id IS NOT NULL AND regexp_full_match(coalesce(incident_type, ''), ' *')
GROUP BY ALL
