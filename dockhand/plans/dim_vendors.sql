SELECT 1 AS run_id, vendor_id::VARCHAR AS vendor_id, v.name,
       regexp_replace(v.full_name, '[\r\n]', ' ', 'g') AS full_name,
       regexp_replace(email, '[\r\n]', ' ', 'g') AS email,
       regexp_replace(phone, '[\r\n]', ' ', 'g') AS phone,
       regexp_replace(billaddress, '[\r\n]', ' ', 'g') AS billaddress, zipcode, country,
       regexp_replace(comments, '[\r\n]', ' ', 'g') AS comments, taxidnum, v.isinactive,
       creditlimit, strftime(create_date, '%Y-%m-%d %H:%M:%S') AS create_date,
       strftime(v.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       payment_terms_id::VARCHAR AS payment_terms_id, currency_id::VARCHAR AS currency_id,
       c.name AS currency, line_of_business_id::VARCHAR AS line_of_business_id,
       b.name AS line_of_business, subsidiary, s.name AS subsidiary_name,
       vendor_type_id::VARCHAR AS vendor_type_id, t.name AS vendor_type
FROM vendor_master v
LEFT JOIN setup_lists c ON c.list_name = 'CURRENCIES' AND c.list_id = v.currency_id
LEFT JOIN setup_lists b ON b.list_name = 'CLASSES' AND b.list_id = v.line_of_business_id
LEFT JOIN setup_lists t ON t.list_name = 'VENDOR_TYPES' AND t.list_id = v.vendor_type_id
LEFT JOIN subsidiaries s ON s.subsidiary_id = v.subsidiary
WHERE v.date_last_modified >= TIMESTAMP '1900-01-01'
