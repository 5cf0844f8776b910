SELECT DISTINCT location_id, name, address, location_id AS parent_id, name AS parent_name,
       address AS parent_address, 0 AS level
FROM locations
WHERE location_id IN (SELECT location_id FROM ({{location_bridge}}))
