WITH RECURSIVE states AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY id ORDER BY since) AS until
    FROM (
        SELECT DISTINCT employee_id AS id, supervisor_id, is_deleted, visible_at AS since
        FROM employee_versions
    )
),
walks AS (
    SELECT id, [id] AS lineage, since, until
    FROM states WHERE supervisor_id IS NULL AND NOT is_deleted
    UNION ALL
    SELECT s.id, [s.id] || lineage, greatest(s.since, w.since), least(s.until, w.until)
    FROM walks w JOIN states s ON s.supervisor_id = w.id AND s.since < w.until AND w.since < s.until
    WHERE NOT is_deleted
),
pairs AS (
    SELECT id, unnest(lineage) AS ancestor_id, generate_subscripts(lineage, 1)::INT - 1 AS level,
           since, until
    FROM walks
),
starts AS (
    SELECT *, since IS DISTINCT FROM
              lag(until) OVER (PARTITION BY id, ancestor_id, level ORDER BY since) AS is_start
    FROM pairs
),
periods AS (
    SELECT *, max(since) FILTER (is_start)
              OVER (PARTITION BY id, ancestor_id, level ORDER BY since) AS valid_from
    FROM starts
)
SELECT id AS employee_id, ancestor_id, level, valid_from,
       nullif(max(until), TIMESTAMP 'infinity') AS valid_to
FROM periods
GROUP BY ALL
