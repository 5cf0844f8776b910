WITH versions AS (
    SELECT *, lead(visible_at, 1, 'infinity'::TIMESTAMP)
                  OVER (PARTITION BY transaction_id ORDER BY visible_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM transaction_versions)
),
days AS (
    SELECT (midnight - INTERVAL 1 DAY)::DATE AS day, midnight
    FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(midnight)
)
SELECT day, currency_id, count(*) AS open_orders,
       sum(amount_unbilled::VARCHAR::DECIMAL(28, 2))::DECIMAL(28, 2) AS unbilled
FROM days JOIN versions ON visible_at < midnight AND replaced_at >= midnight
WHERE transaction_type = 'Purchase Order' AND approval_status = 'Approved'
  AND amount_unbilled::VARCHAR::DECIMAL(28, 2) > 0
GROUP BY day, currency_id
