SELECT employee_id, full_name, supervisor_id FROM employees WHERE coalesce(supervisor_id, 0) = 0
