SELECT *
FROM (SELECT DISTINCT product, role_id, claim_contact_id, role, exposure_id, incident_id, header_id,
             (exposure_id IN (SELECT exposure_id FROM motor_hire_exposures)) IS TRUE
                 AS on_hire_exposure,
             (incident_id IN (SELECT incident_id FROM motor_hire_exposures)) IS TRUE
                 AS on_hire_incident
      FROM motor_roles)
WHERE on_hire_exposure OR on_hire_incident
