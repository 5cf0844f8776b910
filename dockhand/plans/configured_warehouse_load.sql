WITH runs AS (SELECT run_id - 1 AS run_id, run_time FROM ({{half_yearly_runs}}) WHERE run_id > 1),
deltas AS (SELECT * FROM ({{seen_documents}}) WHERE date_last_modified >= mark),
receipts AS (
    SELECT r.run_id, transaction_id, date_last_modified
    FROM runs r LEFT JOIN deltas d ON d.run_id <= r.run_id AND transaction_type = 'Item Receipt'
    QUALIFY rank() OVER (PARTITION BY r.run_id ORDER BY d.run_id DESC) = 1
),
payments AS (
    SELECT r.run_id, transaction_id, date_last_modified, entity_id, currency_id
    FROM runs r LEFT JOIN deltas d ON d.run_id <= r.run_id AND transaction_type = 'Bill Payment'
    QUALIFY rank() OVER (PARTITION BY r.run_id, transaction_id ORDER BY d.run_id DESC) = 1
)
SELECT run_id, 'RECEIPTS' AS table_name, count(transaction_id) AS table_rows,
       coalesce(max(date_last_modified), TIMESTAMP '1900-01-01') AS mark
FROM receipts GROUP BY run_id
UNION ALL
SELECT run_id, 'PAYMENTS', count(transaction_id),
       coalesce(max(date_last_modified), TIMESTAMP '1900-01-01')
FROM payments GROUP BY run_id
UNION ALL
SELECT run_id, 'VENDOR_PAYMENTS',
       count(DISTINCT (entity_id, currency_id)) FILTER (transaction_id IS NOT NULL), NULL
FROM payments GROUP BY run_id
UNION ALL
SELECT run_id, 'ACCOUNTS', (SELECT count(*) FROM setup_lists WHERE list_name = 'ACCOUNTS'), NULL
FROM runs
