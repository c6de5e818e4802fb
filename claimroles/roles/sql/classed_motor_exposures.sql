-- The motor exposures with their codes read.
SELECT *, upper(rtrim(origin, ' ')) AS origin_code,
       origin_code IN ('TP_VEH', 'TP_INJ', 'TP_PRO', 'TP_HIRE') AS is_tp,
       CASE WHEN origin_code = 'AD' THEN 'AD' WHEN origin_code IN ('PA', 'PA_PLUS') THEN 'PA' END
           AS kind,
       incident_id IS NOT NULL AND lower(rtrim(incident_type, ' ')) = 'vehicledamage' AS is_vehicle
FROM exposures_motor
