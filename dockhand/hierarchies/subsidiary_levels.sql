WITH links AS (SELECT subsidiary_id AS node, parent_id AS parent FROM subsidiaries)
SELECT s.subsidiary_id, s.full_name, s.parent_id, p.name AS parent_full_name,
       nullif(depth, 0) AS level
FROM ({{rooted_pairs}})
JOIN subsidiaries s ON s.subsidiary_id = node
LEFT JOIN subsidiaries p ON p.subsidiary_id = s.parent_id
WHERE distance = 0
