WITH links AS (SELECT location_id AS node, parent_id AS parent FROM locations)
SELECT l.location_id, l.name AS location, l.address, l.parent_id, p.name AS parent_location,
       p.address AS parent_loc_address, nullif(depth, 0) AS level
FROM ({{rooted_pairs}})
JOIN locations l ON l.location_id = node
LEFT JOIN locations p ON p.location_id = l.parent_id
WHERE distance = 0
