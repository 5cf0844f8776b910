WITH times AS (
    SELECT job_id, name, arg_max(event_time, event_id) AS time FROM ({{named_events}}) GROUP BY ALL
),
phases(phase, prefix) AS (VALUES ('extract', 'EXTRACT'), ('landing', 'LAND'), ('load', 'LOAD')),
durations AS (
    SELECT entity, phase, date_trunc('month', s.time)::DATE AS month,
           (epoch_us(e.time) - epoch_us(s.time)) // 1000000 AS seconds
    FROM phases
    JOIN times s ON s.name = prefix || 'START'
    JOIN times e ON e.name = prefix || 'END' AND e.job_id = s.job_id AND e.time >= s.time
    JOIN ({{attempts}}) a ON a.job_id = s.job_id AND entity IS NOT NULL
)
SELECT entity, phase, month, count(*) AS jobs,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM durations
GROUP BY entity, phase, month
