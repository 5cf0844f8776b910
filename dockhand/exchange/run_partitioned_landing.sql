WITH runs AS ({{quarterly_runs}}),
entities(entity, kind) AS (VALUES ('PURCHASE_ORDERS', 'Purchase Order'), ('BILLS', 'Bill')),
assigned AS (
    SELECT *, (SELECT min(run_id) FROM runs WHERE run_time > visible_at) AS first_run
    FROM transaction_versions
)
SELECT entity, run_id, run_time::DATE AS extract_date, count(transaction_id) AS landed_rows,
       count(DISTINCT transaction_id) AS documents
FROM (SELECT * FROM entities, runs)
LEFT JOIN assigned ON transaction_type = kind AND first_run = run_id
GROUP BY ALL
