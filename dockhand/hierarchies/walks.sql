-- For the `links(node, parent)` of the including statement: every node met on the way up from each
-- node, itself at 0 steps, until a parent is missing or would be met again.
WITH RECURSIVE up(start, node, parent, path) AS (
    SELECT node, node, parent, [node] FROM links
    UNION ALL
    SELECT start, links.node, links.parent, list_append(path, links.node)
    FROM up JOIN links ON links.node = up.parent
    WHERE NOT list_contains(path, links.node)
)
SELECT *, (len(path) - 1)::INT AS steps,
       len(path) = max(len(path)) OVER (PARTITION BY start) AS is_last
FROM up
