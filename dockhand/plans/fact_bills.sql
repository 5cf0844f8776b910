SELECT 1 AS run_id, transaction_id::VARCHAR AS transaction_id,
       regexp_replace(tranid, '[\r\n]', '', 'g') AS tranid, entity_id::VARCHAR AS entity_id,
       created_from_id::VARCHAR AS created_from_id, currency_id::VARCHAR AS currency_id,
       payment_terms_id::VARCHAR AS payment_terms_id,
       regexp_replace(external_ref_number, '[\r\n]', '', 'g') AS external_ref_number,
       regexp_replace(memo, '[\r\n]', '', 'g') AS memo,
       regexp_replace(status, '[\r\n]', '', 'g') AS status,
       strftime(trandate, '%Y-%m-%d %H:%M:%S') AS trandate,
       strftime(due_date, '%Y-%m-%d %H:%M:%S') AS due_date,
       strftime(closed, '%Y-%m-%d %H:%M:%S') AS closed, total_amount, exchange_rate,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM ({{current_documents}}) d
WHERE transaction_type = 'Bill' AND d.date_last_modified >= TIMESTAMP '1900-01-01'
