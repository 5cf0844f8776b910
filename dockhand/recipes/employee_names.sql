SELECT employee_id, concat_ws(' ', firstname, lastname) AS spaced_name,
       concat(firstname, lastname) AS joined_name
FROM employees
