WITH cells AS (
    SELECT *, column_name NOT LIKE '%\_id' ESCAPE '\' AS is_text
    FROM (
        SELECT transaction_id::VARCHAR AS transaction_id, entity_id::VARCHAR AS entity_id,
               created_by_id::VARCHAR AS created_by_id, location_id::VARCHAR AS location_id,
               transaction_type, tranid, status, external_ref_number, memo, billaddress
        FROM transaction_versions
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(value) AS null_rows,
       if(is_text, max(length(value))::INT, NULL) AS max_length,
       if(is_text, count(*) FILTER (regexp_matches(value, '[\r\n]')), NULL) AS line_break_rows,
       count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY column_name, is_text
