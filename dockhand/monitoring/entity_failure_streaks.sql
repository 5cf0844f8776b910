WITH ordered AS (
    SELECT *, count(*) FILTER (job_status = 'SUCCESS')
                  OVER (PARTITION BY entity ORDER BY runid, job_id) AS successes
    FROM ({{attempts}})
    WHERE run_mode = 'Normal' AND runid IS NOT NULL AND entity IS NOT NULL
)
SELECT f.entity, first(f.job_id ORDER BY f.runid, f.job_id) AS first_job_id,
       min(f.runid) AS first_runid, max(f.runid) AS last_runid, count(*) AS attempts,
       r.runid AS recovered_runid
FROM ordered f
LEFT JOIN ordered r
    ON r.entity = f.entity AND r.job_status = 'SUCCESS' AND r.successes = f.successes + 1
WHERE f.job_status <> 'SUCCESS'
GROUP BY f.entity, f.successes, r.runid
