-- find changed rows
WITH incoming AS (
    SELECT CAST(employee_id AS BIGINT) AS employee_id,
           name,
           full_name,
           firstname,
           lastname,
           jobtitle,
           email,
           isinactive,
           approvallimit,
           CAST(supervisor_id AS BIGINT) AS supervisor_id,
           supervisor_name,
           CAST(approver_id AS BIGINT) AS approver_id,
           approver_name,
           subsidiary,
           line_of_business,
           location,
           cost_center,
           CAST(hireddate AS TIMESTAMP_NTZ) AS hireddate,
           CAST(releasedate AS TIMESTAMP_NTZ) AS releasedate,
           CAST(date_last_modified AS TIMESTAMP_NTZ) AS date_last_modified
    FROM staged_employees
),
known AS (
    SELECT * EXCEPT (is_retired, changed_in_run) FROM employees WHERE NOT is_retired
)
SELECT *, false AS is_retired FROM (SELECT * FROM incoming EXCEPT SELECT * FROM known)
UNION ALL
SELECT *, true AS is_retired FROM known LEFT ANTI JOIN incoming USING (employee_id)
