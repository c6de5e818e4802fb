SELECT origin, incident_type, count(*) AS exposures,
       count(*) - count(incident_id) AS without_incident
FROM exposures_motor
GROUP BY ALL
