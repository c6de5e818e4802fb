SELECT role, count(*) AS role_rows, count(DISTINCT incident_id) AS incidents
FROM hh_orphan_roles
GROUP BY role
