-- The loaded motor roles with their role code read.
SELECT *, lower(rtrim(role, ' ')) AS role_code,
       role_code IN ('repairshop', 'hirecompany_adm', 'thirdparty_adm', 'tpinsurer_adm',
                     'recoveryagent') AS is_vehicle_role
FROM decode_role_headers
WHERE product = 'motor'
