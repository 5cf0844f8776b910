WITH errors AS (
    SELECT runid, message_timestamp, target_table, message_stage, message_type, message_desc,
           count(*) AS copies
    FROM ({{error_messages}})
    GROUP BY ALL
),
attempts AS ({{attempts}})
SELECT e.*, a.job_id, a.run_mode
FROM errors e LEFT JOIN LATERAL (
    SELECT * FROM attempts
    WHERE runid = e.runid AND entity = e.target_table AND opened_at <= e.message_timestamp
    ORDER BY opened_at DESC, job_id DESC
    LIMIT 1
) a ON true
