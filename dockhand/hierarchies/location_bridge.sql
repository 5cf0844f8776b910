WITH links AS (SELECT location_id AS node, parent_id AS parent FROM locations)
SELECT l.location_id, l.name AS location, l.address, a.location_id AS parent_id,
       a.name AS parent_location, a.address AS parent_loc_address, distance AS level,
       CASE WHEN distance = 0 THEN NULL WHEN depth = 1 THEN 0 ELSE depth END AS q_level
FROM ({{rooted_pairs}})
JOIN locations l ON l.location_id = node
JOIN locations a ON a.location_id = ancestor
