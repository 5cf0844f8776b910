WITH attempts AS ({{attempts}}),
runs AS (SELECT runid FROM attempts UNION SELECT runid FROM message_log)
SELECT runid, count(job_id) AS attempts, count(*) FILTER (job_status = 'SUCCESS') AS succeeded,
       count(*) FILTER (job_status = 'Error') AS failed,
       count(*) FILTER (job_status = 'In-Progress') AS in_progress,
       count(*) FILTER (run_mode = 'Re-Process') AS reprocessed,
       (SELECT count(*) FROM ({{error_messages}}) m WHERE m.runid = runs.runid) AS error_messages,
       count(*) FILTER (run_mode = 'Normal' AND job_status = 'SUCCESS'
                        AND entity = 'PURCHASE_ORDERS') > 0
       AND count(*) FILTER (run_mode = 'Normal' AND job_status = 'Error'
                            AND entity NOT IN ('PURCHASE_ORDERS', 'CUSTOM_FORM')) > 0
           AS gate_breached
FROM runs LEFT JOIN attempts USING (runid)
WHERE runid IS NOT NULL
GROUP BY runs.runid
