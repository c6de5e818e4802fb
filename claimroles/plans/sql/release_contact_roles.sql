WITH judged AS (
    SELECT *, CASE
        WHEN claim_ref IS NULL THEN 'no_unit'
        WHEN count(role_id) OVER (PARTITION BY role_id) <> 1 THEN 'bad_id'
        WHEN incident_id IS NULL THEN NULL
        WHEN incident_id NOT IN (SELECT incident_id FROM incidents) THEN 'incident_not_found'
        WHEN lower(rtrim(role, ' ')) IN ('repairshop', 'hirecompany_adm', 'thirdparty_adm',
                                         'tpinsurer_adm', 'recoveryagent')
            AND incident_id NOT IN (SELECT incident_id FROM incidents
                                    WHERE lower(rtrim(subtype, ' ')) = 'vehicleincident')
            THEN 'not_vehicle_incident'
        WHEN lower(rtrim(role, ' ')) IN ('recoveryagent', 'tpinsurer_adm')
            AND count(DISTINCT claim_contact_id)
                OVER (PARTITION BY incident_id, lower(rtrim(role, ' '))) > 1
            THEN 'shared_incident_role'
    END AS fault
    FROM load_contact_roles
)
SELECT *, CASE WHEN fault IS NOT NULL THEN 'rejected'
               WHEN count(fault) OVER (PARTITION BY claim_ref) > 0 THEN 'held'
               ELSE 'released' END AS status
FROM judged
