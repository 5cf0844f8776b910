-- total the touched ranges
-- merge by: vendor_id, order_range
-- delete when: orders = 0
-- ranges of purchase_orders: staged_purchase_orders.transaction_id
WITH counted AS (
    SELECT transaction_id, entity_id, 1 AS orders, amount_unbilled * exchange_rate AS unbilled
    FROM purchase_orders
    UNION ALL
    -- A vendor that has lost its last order in a range gets a total of 0, which deletes it.
    SELECT transaction_id, entity_id, 0, NULL
    FROM replaced_purchase_orders
)
SELECT entity_id AS vendor_id,
       floor(transaction_id / :purchase_orders_ids_per_range) AS order_range,
       sum(orders) AS orders,
       sum(unbilled) AS unbilled
FROM counted
WHERE entity_id IS NOT NULL
GROUP BY vendor_id, order_range
