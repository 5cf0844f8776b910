WITH links AS (SELECT employee_id AS node, supervisor_id AS parent FROM employees)
SELECT e.employee_id, e.full_name AS employee_name, e.jobtitle AS employee_job_title,
       a.employee_id AS supervisor_id, a.full_name AS supervisor_name,
       a.jobtitle AS supervisor_job_title, distance AS level,
       CASE WHEN distance = 0 THEN NULL WHEN depth = 1 THEN 0 ELSE depth END AS q_level
FROM ({{rooted_pairs}})
JOIN employees e ON e.employee_id = node
JOIN employees a ON a.employee_id = ancestor
