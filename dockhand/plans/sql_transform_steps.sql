WITH orders AS ({{current_orders}}),
open_orders AS (SELECT * FROM orders WHERE amount_unbilled > 0),
steps(step_no, label, step_rows) AS (
    SELECT 1, 'orders', count(*) FROM orders
    UNION ALL SELECT 2, 'open orders', count(*) FROM open_orders
    UNION ALL SELECT 3, 'open vendors', count(DISTINCT entity_id) FROM open_orders
    UNION ALL SELECT 4, 'open currencies', count(DISTINCT currency_id) FROM open_orders
)
SELECT 1 AS run_id, 'ORDERS' AS entity, step_no, label, replace(label, ' ', '_') AS table_name,
       'done' AS outcome, step_rows
FROM steps
