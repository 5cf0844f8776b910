SELECT employee_id, approvallimit::VARCHAR::DECIMAL(28, 2) AS approvallimit,
       NULL::DATE AS confirmed_on
FROM employees
