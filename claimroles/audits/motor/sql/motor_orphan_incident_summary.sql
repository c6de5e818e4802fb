SELECT e.origin, count(*) AS with_incident, count(*) - count(i.incident_id) AS not_found
FROM exposures_motor e
LEFT JOIN incidents i ON i.incident_id = e.incident_id
WHERE e.incident_id IS NOT NULL
GROUP BY ALL
