SELECT subsidiary AS subsidiary_id, list(amount ORDER BY amount) AS amounts
FROM ({{current_orders}}) LEFT JOIN vendor_master ON vendor_id = entity_id
WHERE amount IS NOT NULL
GROUP BY subsidiary
