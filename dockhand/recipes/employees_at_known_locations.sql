SELECT employee_id, location_id, address FROM employees JOIN locations USING (location_id)
