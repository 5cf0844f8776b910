WITH runs AS (
    SELECT run_id, run_time AS cutoff, run_time AS archived_after,
           lag(run_time, 1, TIMESTAMP '-infinity') OVER (ORDER BY run_id) AS archived_before
    FROM ({{half_yearly_runs}}) WHERE run_id <= 3
)
SELECT * FROM ({{archiving_steps}})
