SELECT sum(((incident_id IN (SELECT incident_id FROM exposures_household)) IS TRUE)::INT)::BIGINT
           AS explained_rows,
       count(*) AS orphan_rows
FROM hh_orphan_roles
