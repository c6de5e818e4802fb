SELECT e.loss_party, count(*) AS with_incident, count(*) - count(i.incident_id) AS not_found,
       count(i.incident_id) AS found
FROM exposures_household e
LEFT JOIN incidents i ON i.incident_id = e.incident_id
WHERE e.incident_id IS NOT NULL
GROUP BY ALL
