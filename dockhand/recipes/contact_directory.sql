SELECT vendor_id, name, email, phone, NULL::BIGINT AS employee_id FROM vendor_master
UNION ALL
SELECT NULL, name, email, NULL, employee_id FROM employees
