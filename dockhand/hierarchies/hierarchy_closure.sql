WITH links AS ({{all_links}})
SELECT hierarchy, id AS node_id, split_part(ancestor, ':', 2)::BIGINT AS ancestor_id, distance
FROM ({{rooted_pairs}}) JOIN links USING (node)
WHERE distance > 0
