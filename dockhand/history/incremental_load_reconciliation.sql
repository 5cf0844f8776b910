WITH runs AS ({{half_yearly_runs}}),
loaded AS (
    SELECT transaction_id, arg_max(visible_at, run_id) AS loaded_visible_at
    FROM ({{order_deltas}})
    GROUP BY transaction_id
),
source AS (
    SELECT * FROM transaction_versions WHERE visible_at < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY visible_at DESC) = 1
)
SELECT transaction_id, if(loaded_visible_at IS NULL, 'missing', 'stale') AS finding,
       visible_at AS source_visible_at, date_last_modified AS source_modified, loaded_visible_at
FROM source LEFT JOIN loaded USING (transaction_id)
WHERE loaded_visible_at <> visible_at
   OR loaded_visible_at IS NULL AND transaction_type = 'Purchase Order'
