WITH events AS ({{named_events}})
SELECT job_id, runid, entity, run_mode, event_time AS opened_at, coalesce((
    SELECT if(name = 'ERROR', 'Error', 'SUCCESS') FROM events
    WHERE job_id = o.job_id AND name IN ('ERROR', 'COMPLETED') ORDER BY event_id DESC LIMIT 1
), 'In-Progress') AS job_status
FROM events o
WHERE name = 'OPEN'
QUALIFY event_id = min(event_id) OVER (PARTITION BY job_id)
