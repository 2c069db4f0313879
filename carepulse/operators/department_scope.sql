-- Encounters of the departments granted to analyst_03, rows unchanged (DuckDB).
SELECT e.* FROM encounters e
WHERE e.department_id IN (SELECT department_id FROM department_grants WHERE user_name = 'analyst_03')
