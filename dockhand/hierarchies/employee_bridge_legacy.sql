WITH links AS (SELECT employee_id AS node, nullif(supervisor_id, 0) AS parent FROM employees)
SELECT employee_id, concat_ws(if(depth = 0, ' ', ''), firstname, lastname) AS name,
       if(distance = 0, coalesce(supervisor_id, 0), ancestor) AS supervisor_id, distance AS level,
       if(distance = 0 OR depth = 1, 0, depth) AS q_level
FROM ({{rooted_pairs}}) JOIN employees ON employee_id = node
