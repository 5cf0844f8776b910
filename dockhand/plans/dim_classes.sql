SELECT 1 AS run_id, regexp_replace(accpac_lob_codes, '[\r\n]', ' ', 'g') AS accpac_lob_codes,
       regexp_replace(extid, '[\r\n]', ' ', 'g') AS class_extid, list_id::VARCHAR AS class_id,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       regexp_replace(full_name, '[\r\n]', ' ', 'g') AS full_name,
       regexp_replace(hyperion_lob_codes, '[\r\n]', ' ', 'g') AS hyperion_lob_codes, isinactive,
       regexp_replace(code, '[\r\n]', ' ', 'g') AS line_of_business_code, name,
       parent_id::VARCHAR AS parent_id
FROM setup_lists l
WHERE list_name = 'CLASSES' AND l.date_last_modified >= TIMESTAMP '1900-01-01'
