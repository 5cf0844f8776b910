WITH links AS (SELECT employee_id AS node, supervisor_id AS parent FROM employees),
managers AS (
    SELECT start, node, steps, if(isinactive = 'Yes', NULL, approvallimit) AS usable_limit
    FROM ({{walks}}) JOIN employees ON employee_id = node
    WHERE steps > 0
)
SELECT transaction_id, amount,
       arg_min(node, steps) FILTER (usable_limit >= amount) AS required_approver_id,
       min(steps) FILTER (usable_limit >= amount) AS steps_up,
       coalesce(bool_or(node = po_approver_id), false) AS approver_in_chain
FROM ({{current_orders}}) LEFT JOIN managers ON start = created_by_id
GROUP BY transaction_id, amount
