SELECT COLUMNS('_id$')::VARCHAR,
       regexp_replace(
           COLUMNS(['name', 'full_name', 'salesdescription', 'type_name', 'isinactive']),
           '[\r\n]', ' ', 'g'
       ),
       strftime(COLUMNS(['created', 'date_last_modified']), '%Y-%m-%d %H:%M:%S')
FROM item_master
