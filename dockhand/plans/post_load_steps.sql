SELECT vendor_id, name AS vendor_name, count(*) AS orders, sum(amount) AS amount,
       max(trandate) AS last_trandate
FROM ({{current_orders}}) o JOIN vendor_master ON entity_id = vendor_id
WHERE o.amount IS NOT NULL
GROUP BY vendor_id, name
