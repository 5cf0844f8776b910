SELECT extract_date, entity, run_id, stamp, max(modified_at) AS modified_at, count(*) AS files,
       sum(octet_length(content))::BIGINT AS bytes
FROM ({{extract_files}}) f
GROUP BY extract_date, entity, run_id, stamp
QUALIFY row_number() OVER (
    PARTITION BY extract_date, entity ORDER BY max(f.modified_at) DESC, run_id DESC, stamp DESC
) = 1
