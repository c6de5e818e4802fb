WITH allowed AS (
    SELECT case_id, coalesce(list(incident_id) FILTER (is_vehicle), []) AS incident_ids
    FROM classed_motor_exposures
    WHERE is_tp
    GROUP BY case_id
)
SELECT role, count(*) FILTER (incident_id IS NULL AND len(incident_ids) > 0) AS missing_incident,
       count(incident_id) FILTER (NOT list_contains(incident_ids, incident_id)) AS wrong_incident
FROM motor_roles
JOIN allowed USING (case_id)
WHERE is_vehicle_role
GROUP BY role
