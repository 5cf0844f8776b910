SELECT 1 AS run_id, regexp_replace(extid, '[\r\n]', ' ', 'g') AS currency_extid,
       list_id::VARCHAR AS currency_id,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       isinactive AS is_inactive, regexp_replace(name, '[\r\n]', ' ', 'g') AS name, precision_0,
       code AS symbol
FROM setup_lists l
WHERE list_name = 'CURRENCIES' AND l.date_last_modified >= TIMESTAMP '1900-01-01'
