WITH links AS (
    SELECT * FROM ({{all_links}}) WHERE hierarchy IN ('employees', 'locations', 'items')
),
ends AS (
    SELECT start, steps, list_position(path, parent) AS cycle_entry,
           list_transform(path, lambda node: split_part(node, ':', 2)::BIGINT) AS ids
    FROM ({{walks}})
    WHERE is_last AND parent IS NOT NULL
)
SELECT split_part(start, ':', 1) AS hierarchy, ids[1] AS node_id,
       CASE WHEN cycle_entry = 1 THEN 'cycle' WHEN cycle_entry > 1 THEN 'below_cycle'
            WHEN steps = 0 THEN 'orphan' ELSE 'below_orphan' END AS reason,
       coalesce(list_min(ids[cycle_entry:]), ids[-1]) AS cause_id,
       coalesce(cycle_entry - 1, steps)::INT AS distance
FROM ends
