SELECT 1 AS run_id, * FROM transaction_versions WHERE date_last_modified >= TIMESTAMP '2025-10-01'
