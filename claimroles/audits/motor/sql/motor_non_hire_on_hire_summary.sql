SELECT role, count(*) AS role_rows, count(*) FILTER (on_hire_exposure) AS on_hire_exposure,
       count(*) FILTER (on_hire_incident) AS on_hire_incident
FROM motor_hire_linked_roles
WHERE lower(rtrim(role, ' ')) <> 'hirecompany_adm'
GROUP BY role
