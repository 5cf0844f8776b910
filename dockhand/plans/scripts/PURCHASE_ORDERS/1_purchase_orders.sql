-- merge the delta
-- merge by: transaction_id
SELECT CAST(transaction_id AS BIGINT) AS transaction_id,
       tranid,
       CAST(entity_id AS BIGINT) AS entity_id,
       CAST(currency_id AS BIGINT) AS currency_id,
       CAST(payment_terms_id AS BIGINT) AS payment_terms_id,
       CAST(location_id AS BIGINT) AS location_id,
       CAST(created_by_id AS BIGINT) AS created_by_id,
       CAST(po_approver_id AS BIGINT) AS po_approver_id,
       CAST(trandate AS TIMESTAMP_NTZ) AS trandate,
       CAST(due_date AS TIMESTAMP_NTZ) AS due_date,
       status,
       approval_status,
       total_amount,
       amount_unbilled,
       exchange_rate,
       CAST(date_last_modified AS TIMESTAMP_NTZ) AS date_last_modified,
       run_id AS changed_in_run
FROM staged_purchase_orders
