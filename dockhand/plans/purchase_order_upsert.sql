WITH runs AS ({{half_yearly_runs}})
SELECT transaction_id, entity_id, status, total_amount, amount_unbilled, date_last_modified,
       min(run_id) OVER (PARTITION BY transaction_id) AS first_run_id, run_id AS last_run_id
FROM ({{order_deltas}})
QUALIFY run_id = max(run_id) OVER (PARTITION BY transaction_id)
