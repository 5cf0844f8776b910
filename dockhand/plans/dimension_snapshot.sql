SELECT 1 AS run_id, * FROM employees
