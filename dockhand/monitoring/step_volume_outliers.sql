WITH volumes AS (
    SELECT DISTINCT target_table, message_stage, message_timestamp, runid,
           regexp_extract(message_desc, '^\d+')::BIGINT AS affected_rows
    FROM message_log
    WHERE regexp_full_match(message_desc, '\d{1,15} row\(s\) affected\.')
      AND target_table IS NOT NULL AND message_stage IS NOT NULL
),
compared AS (
    SELECT *, quantile_disc(affected_rows, 0.5) OVER recent AS baseline
    FROM volumes
    WINDOW recent AS (
        PARTITION BY target_table, message_stage ORDER BY message_timestamp, runid, affected_rows
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent = 5
)
SELECT *, if(affected_rows > baseline, 'high', 'low') AS direction
FROM compared
WHERE affected_rows > 3 * baseline OR 3 * affected_rows < baseline
