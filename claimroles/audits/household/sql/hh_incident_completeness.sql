SELECT count(*) AS exposures, nullif(count(*), 0) - count(incident_id) AS without_incident
FROM exposures_household
