WITH links AS ({{all_links}}),
levelled AS (
    SELECT hierarchy, coalesce(depth, -1) AS level,
           NOT EXISTS (SELECT 1 FROM links child WHERE child.parent = l.node) AS is_leaf
    FROM links l LEFT JOIN ({{rooted_pairs}}) p ON p.node = l.node AND distance = 0
)
SELECT hierarchy, level, count(*) AS nodes, count(*) FILTER (is_leaf) AS leaves,
       max(level) OVER (PARTITION BY hierarchy) AS max_depth
FROM levelled
GROUP BY hierarchy, level
