SELECT * REPLACE (regexp_replace(
    message_desc, '(access_key_id=|secret_access_key=)[^;'' \t\r\n]+', '\1***', 'g'
) AS message_desc)
FROM message_log
