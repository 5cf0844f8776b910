WITH links AS (SELECT location_id AS node, parent_id AS parent FROM locations)
SELECT ancestor AS location_id, count(*) AS orders, count(DISTINCT entity_id) AS vendors
FROM ({{rooted_pairs}}) JOIN ({{current_orders}}) o ON o.location_id = node
GROUP BY ancestor
