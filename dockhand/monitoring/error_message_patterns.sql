SELECT regexp_replace(
           regexp_replace(
               regexp_extract(coalesce(message_desc, ''), '^[^\r\n]*'), '''[^'']*''', '?', 'g'
           ), '[0-9]+', '#', 'g'
       ) AS pattern,
       count(*) AS messages, count(DISTINCT runid) AS runs,
       count(DISTINCT target_table) FILTER (target_table <> '') AS entities,
       min(message_timestamp) AS first_seen, max(message_timestamp) AS last_seen
FROM ({{error_messages}})
GROUP BY pattern
