-- Each link that a rule asks for, beside the picks that decide it.
WITH own_case AS (
    SELECT 'motor' AS product, * FROM pick_motor_case_links
    UNION ALL BY NAME
    SELECT 'household' AS product, case_id, exposure_id AS tp_exposure_id,
           incident_id AS tp_incident_id, vehicle_exposure_id, vehicle_incident_id
    FROM pick_hh_tp_links
),
asked AS (
    SELECT *, 'exposure' AS link FROM link_requests WHERE wants_exposure AND role IS NOT NULL
    UNION ALL
    SELECT *, 'incident' AS link FROM link_requests WHERE wants_incident AND role IS NOT NULL
),
answered AS (
    SELECT asked.*,
           keyword = 'THIRDPARTY'
               OR (keyword IS NOT NULL AND product = 'motor' AND link = 'exposure') AS routed,
           CASE keyword WHEN 'THIRDPARTY' THEN tp_exposure_id WHEN 'ANCILLARY' THEN pa_exposure_id
                        WHEN 'MOTOR AD' THEN ad_exposure_id END AS deciding_pick,
           CASE WHEN routed IS NOT TRUE THEN NULL
                WHEN keyword = 'THIRDPARTY' AND is_vehicle_role
                    THEN if(link = 'exposure', vehicle_exposure_id, vehicle_incident_id)
                ELSE if(link = 'exposure', deciding_pick, tp_incident_id) END AS filled
    FROM asked LEFT JOIN own_case USING (product, case_id)
)
SELECT DISTINCT product, claim_id, claim_contact_id, header_id, case_id, role, link,
       CASE WHEN routed IS NOT TRUE THEN 'no_route'
            WHEN case_id IS NULL THEN 'no_case'
            WHEN deciding_pick IS NULL THEN 'no_exposure'
            WHEN is_vehicle_role THEN 'no_vehicle_incident'
            ELSE 'no_incident' END AS cause
FROM answered
WHERE filled IS NULL
