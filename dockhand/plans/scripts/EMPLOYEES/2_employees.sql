-- apply changes
SELECT * FROM employees LEFT ANTI JOIN employee_changes USING (employee_id)
UNION ALL
SELECT *, :run_id AS changed_in_run FROM employee_changes
