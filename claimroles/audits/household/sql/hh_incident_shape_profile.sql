SELECT regexp_replace(incident_id, '[0-9].*', '', 's') AS id_shape, subtype, count(*) AS exposures,
       count(DISTINCT incident_id) AS incidents
FROM exposures_household
LEFT JOIN incidents USING (incident_id)
WHERE incident_id IS NOT NULL
GROUP BY ALL
