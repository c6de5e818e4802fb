WITH named AS (
    SELECT incident_id FROM exposures_motor UNION ALL SELECT incident_id FROM exposures_household
),
spelt AS (
    SELECT incident_id, incident_id IN (SELECT incident_id FROM incidents) AS staged,
           regexp_replace(translate(trim(incident_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz'), '[_: -]+', '_', 'g') AS plain
    FROM (SELECT incident_id FROM named UNION SELECT incident_id FROM incidents)
    WHERE incident_id IS NOT NULL
)
SELECT missing.incident_id,
       CASE count(known.incident_id) WHEN 0 THEN 'not_staged' WHEN 1 THEN 'misspelt'
            ELSE 'ambiguous' END AS status,
       count(known.incident_id) AS candidates,
       if(candidates = 1, min(known.incident_id), NULL) AS matched_incident_id,
       (SELECT count(*) FROM named WHERE incident_id = missing.incident_id) AS exposure_rows,
       (SELECT count(*) FROM load_contact_roles WHERE incident_id = missing.incident_id) AS role_rows
FROM spelt missing LEFT JOIN spelt known ON known.staged AND known.plain = missing.plain
WHERE NOT missing.staged
GROUP BY missing.incident_id
