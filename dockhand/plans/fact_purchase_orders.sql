SELECT 1 AS run_id, transaction_id::VARCHAR AS transaction_id,
       regexp_replace(transaction_type, '[\r\n]', '', 'g') AS transaction_type,
       regexp_replace(tranid, '[\r\n]', '', 'g') AS tranid,
       entity_id::VARCHAR AS entity_id, currency_id::VARCHAR AS currency_id,
       payment_terms_id::VARCHAR AS payment_terms_id, location_id::VARCHAR AS location_id,
       created_by_id::VARCHAR AS created_by_id, po_approver_id::VARCHAR AS po_approver_id,
       created_from_id::VARCHAR AS created_from_id, custom_form_id::VARCHAR AS custom_form_id,
       strftime(trandate, '%Y-%m-%d %H:%M:%S') AS trandate,
       strftime(due_date, '%Y-%m-%d %H:%M:%S') AS due_date,
       strftime(create_date, '%Y-%m-%d %H:%M:%S') AS create_date,
       strftime(shipment_received, '%Y-%m-%d %H:%M:%S') AS shipment_received,
       strftime(closed, '%Y-%m-%d %H:%M:%S') AS closed,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       regexp_replace(status, '[\r\n]', '', 'g') AS status,
       regexp_replace(approval_status, '[\r\n]', '', 'g') AS approval_status,
       regexp_replace(carrier, '[\r\n]', '', 'g') AS carrier,
       regexp_replace(external_ref_number, '[\r\n]', '', 'g') AS external_ref_number,
       regexp_replace(memo, '[\r\n]', '', 'g') AS memo,
       regexp_replace(billaddress, '[\r\n]', '', 'g') AS billaddress,
       is_intercompany, total_amount, amount_unbilled, exchange_rate
FROM ({{current_orders}}) o
WHERE o.date_last_modified >= TIMESTAMP '2025-01-01'
