SELECT ancestor_id AS employee_id, date_trunc('month', create_date)::DATE AS month,
       count(*) FILTER (level = 0) AS own_orders, count(*) AS team_orders,
       coalesce(sum(amount), 0) AS team_amount
FROM ({{current_orders}})
JOIN ({{employee_bridge_history}}) bridge ON bridge.employee_id = created_by_id
    AND valid_from <= create_date AND create_date < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY ALL
