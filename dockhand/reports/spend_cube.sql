WITH placed AS (
    SELECT entity_id, amount, subsidiary AS subsidiary_id, vendor_type_id,
           year(trandate)::INT AS order_year
    FROM ({{current_orders}}) LEFT JOIN vendor_master ON vendor_id = entity_id
)
SELECT grouping(subsidiary_id, vendor_type_id, order_year)::INT AS rolled_up, subsidiary_id,
       vendor_type_id, order_year, count(*) AS orders, count(DISTINCT entity_id) AS vendors,
       coalesce(sum(amount), 0) AS amount
FROM placed
GROUP BY CUBE (subsidiary_id, vendor_type_id, order_year)
HAVING count(*) > 0
