SELECT 1 AS run_id, transaction_id, transaction_type, tranid, entity_id, external_ref_number, memo,
       billaddress, total_amount, exchange_rate, date_trunc('second', trandate) AS trandate,
       date_trunc('second', date_last_modified) AS date_last_modified
FROM transaction_versions
