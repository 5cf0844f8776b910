-- For the `links(node, parent)` of the including statement: each node that reaches a root, its
-- depth, and every ancestor with its distance, the node itself at 0.
WITH RECURSIVE down(node, lineage) AS (
    SELECT node, [node] FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.node, list_prepend(links.node, lineage) FROM links JOIN down ON parent = down.node
)
SELECT node, (len(lineage) - 1)::INT AS depth, lineage[-1] AS root, unnest(lineage) AS ancestor,
       (generate_subscripts(lineage, 1) - 1)::INT AS distance
FROM down
