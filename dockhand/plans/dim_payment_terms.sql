SELECT 1 AS run_id, date_driven,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified, days_until_due,
       discount_days, isinactive, is_preferred, minimum_days, name,
       regexp_replace(payment_terms_extid, '[\r\n]', ' ', 'g') AS payment_terms_extid,
       payment_terms_id::VARCHAR AS payment_terms_id, percentage_discount
FROM payment_terms t
WHERE t.date_last_modified > TIMESTAMP '1900-01-01'
