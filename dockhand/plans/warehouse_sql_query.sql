WITH runs(run_id, run_time) AS (VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2026-01-01')),
vendors AS (
    SELECT run_id, vendor_id AS entity_id, if(is_deleted, NULL, country) AS country
    FROM runs JOIN vendor_versions ON visible_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_id, vendor_id ORDER BY visible_at DESC) = 1
),
buyers AS (
    SELECT run_id, employee_id AS created_by_id, if(is_deleted, NULL, department_id) AS department_id
    FROM runs JOIN employee_versions ON visible_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_id, employee_id ORDER BY visible_at DESC) = 1
)
SELECT run_id, country, department_id, count(*) AS orders,
       coalesce(sum(total_amount * exchange_rate), 0) AS amount
FROM ({{seen_documents}})
LEFT JOIN vendors USING (run_id, entity_id)
LEFT JOIN buyers USING (run_id, created_by_id)
WHERE transaction_type = 'Purchase Order' AND date_last_modified >= mark
GROUP BY ALL
