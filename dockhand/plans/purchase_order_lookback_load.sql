WITH runs AS ({{half_yearly_runs}}),
written AS (
    SELECT * FROM ({{seen_documents}})
    WHERE transaction_type = 'Purchase Order' AND date_last_modified >= mark - INTERVAL 90 DAY
    QUALIFY run_id = min(run_id) OVER (PARTITION BY transaction_id, visible_at)
)
SELECT transaction_id, entity_id, status, total_amount, amount_unbilled, date_last_modified,
       visible_at, min(run_id) OVER (PARTITION BY transaction_id) AS first_run_id,
       run_id AS last_run_id, date_last_modified < mark AS was_late
FROM written
QUALIFY run_id = max(run_id) OVER (PARTITION BY transaction_id)
