WITH links AS (SELECT employee_id AS node, supervisor_id AS parent FROM employees)
SELECT e.employee_id, e.full_name AS employee_name, e.jobtitle AS employee_job_title,
       e.supervisor_id, s.full_name AS supervisor_name, s.jobtitle AS supervisor_job_title,
       depth AS level
FROM ({{rooted_pairs}})
JOIN employees e ON e.employee_id = node
LEFT JOIN employees s ON s.employee_id = e.supervisor_id
WHERE distance = 0
