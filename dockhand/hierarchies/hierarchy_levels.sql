WITH links AS ({{all_links}})
SELECT hierarchy, id AS node_id, depth AS level, split_part(root, ':', 2)::BIGINT AS root_id
FROM ({{rooted_pairs}}) JOIN links USING (node)
WHERE distance = 0
