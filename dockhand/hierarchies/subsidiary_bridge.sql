WITH links AS (SELECT subsidiary_id AS node, parent_id AS parent FROM subsidiaries)
SELECT s.subsidiary_id, s.full_name, a.subsidiary_id AS parent_id,
       if(distance = 0, s.full_name, a.name) AS parent_full_name, distance AS level,
       CASE WHEN distance = 0 THEN NULL WHEN depth = 1 THEN 0 ELSE depth END AS q_level
FROM ({{rooted_pairs}})
JOIN subsidiaries s ON s.subsidiary_id = node
JOIN subsidiaries a ON a.subsidiary_id = ancestor
