WITH links AS (
    SELECT transaction_id AS node, created_from_id AS parent, transaction_type
    FROM ({{current_documents}})
),
origins AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS chain_size
    FROM ({{walks}})
    WHERE is_last AND (parent IS NULL OR NOT list_contains(path, parent))
)
SELECT d.node AS transaction_id, o.node AS origin_id, t.transaction_type AS origin_type,
       o.steps AS depth, o.chain_size,
       CASE WHEN o.node IS NULL THEN 'cycle' WHEN o.parent IS NULL THEN 'complete'
            ELSE 'broken' END AS chain_end
FROM links d
LEFT JOIN origins o ON o.start = d.node
LEFT JOIN links t ON t.node = o.node
