WITH deciding AS (
    SELECT * FROM ({{attempts}}) WHERE runid IS NOT NULL AND entity IS NOT NULL
    QUALIFY job_id = max(job_id) OVER (PARTITION BY runid, entity)
)
SELECT runid, count(*)::INT AS entity_count, string_agg(entity, ',' ORDER BY entity) AS entities
FROM deciding
WHERE job_status <> 'SUCCESS'
GROUP BY runid
