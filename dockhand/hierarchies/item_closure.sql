WITH links AS (SELECT item_id AS node, parent_id AS parent FROM item_master)
SELECT node AS item_id, ancestor AS ancestor_id, distance, root AS root_id
FROM ({{rooted_pairs}})
WHERE distance > 0
