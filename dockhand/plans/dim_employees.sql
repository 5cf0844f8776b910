SELECT 1 AS run_id, e.employee_id::VARCHAR AS employee_id, e.name,
       regexp_replace(e.full_name, '[\r\n]', ' ', 'g') AS full_name, e.firstname, e.lastname,
       regexp_replace(e.jobtitle, '[\r\n]', ' ', 'g') AS jobtitle,
       regexp_replace(e.email, '[\r\n]', ' ', 'g') AS email, e.isinactive, e.approvallimit,
       strftime(e.hireddate, '%Y-%m-%d %H:%M:%S') AS hireddate,
       strftime(e.releasedate, '%Y-%m-%d %H:%M:%S') AS releasedate,
       strftime(e.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       e.supervisor_id::VARCHAR AS supervisor_id, e.approver_id::VARCHAR AS approver_id,
       e.subsidiary_id::VARCHAR AS subsidiary_id, e.class_id::VARCHAR AS class_id,
       e.location_id::VARCHAR AS location_id, e.department_id::VARCHAR AS department_id,
       m.name AS supervisor_name, a.name AS approver_name, s.name AS subsidiary,
       b.name AS line_of_business, l.name AS location, d.name AS cost_center
FROM employees e
JOIN subsidiaries s ON s.subsidiary_id = e.subsidiary_id
LEFT JOIN employees m ON m.employee_id = e.supervisor_id
LEFT JOIN employees a ON a.employee_id = e.approver_id
LEFT JOIN locations l ON l.location_id = e.location_id
LEFT JOIN setup_lists b ON b.list_name = 'CLASSES' AND b.list_id = e.class_id
LEFT JOIN setup_lists d ON d.list_name = 'DEPARTMENTS' AND d.list_id = e.department_id
WHERE e.date_last_modified >= TIMESTAMP '1900-01-01'
