WITH links AS (SELECT employee_id AS node, supervisor_id AS parent FROM employees)
SELECT ancestor AS employee_id, any_value(depth - distance) AS depth,
       count(DISTINCT node) AS team_size, count(transaction_id) FILTER (distance = 0) AS own_orders,
       count(transaction_id) AS team_orders, coalesce(sum(amount), 0) AS team_amount
FROM ({{rooted_pairs}}) LEFT JOIN ({{current_orders}}) ON created_by_id = node
GROUP BY ancestor
