-- arg_max skips the events without a time.
SELECT job_id, a.runid, a.entity, a.run_mode, job_status,
       arg_max(event_time, event_id) FILTER (name = 'EXTRACTSTART') AS extract_start,
       arg_max(event_time, event_id) FILTER (name = 'EXTRACTEND') AS extract_end,
       arg_max(event_time, event_id) FILTER (name = 'LANDSTART') AS landing_start,
       arg_max(event_time, event_id) FILTER (name = 'LANDEND') AS landing_end,
       arg_max(event_time, event_id) FILTER (name = 'LOADSTART') AS load_start,
       arg_max(event_time, event_id) FILTER (name IN ('LOADEND', 'COMPLETED')) AS load_end
FROM ({{attempts}}) a JOIN ({{named_events}}) USING (job_id)
GROUP BY ALL
