-- The delta of each run in `runs(run_id, run_time)`, which the including statement defines.
WITH seen AS (
    SELECT * FROM runs JOIN transaction_versions ON visible_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, transaction_id ORDER BY visible_at DESC) = 1
),
seen_orders AS (
    SELECT * FROM seen
    WHERE transaction_type = 'Purchase Order' AND date_last_modified >= TIMESTAMP '1900-01-01'
)
SELECT * FROM seen_orders o
WHERE date_last_modified >= coalesce(
    (SELECT max(date_last_modified) FROM seen_orders earlier WHERE earlier.run_time < o.run_time),
    TIMESTAMP '1900-01-01'
)
