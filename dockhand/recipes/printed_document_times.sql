SELECT transaction_id, strftime(visible_at, '%Y-%m-%d %H:%M:%S') AS visible_at,
       strftime(trandate, '%Y-%m-%d %H:%M:%S') AS trandate,
       strftime(date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified
FROM transaction_versions
