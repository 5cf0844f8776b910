SELECT *, coalesce(len(list_filter(records, lambda v: NOT (
    len(v) = 9
    AND (v[1] IS NULL OR regexp_full_match(v[1], '\d+') AND try_cast(v[1] AS INT) IS NOT NULL)
    AND (v[2] IS NULL OR regexp_full_match(v[2], '\d+') AND try_cast(v[2] AS BIGINT) IS NOT NULL)
    AND (v[6] IS NULL OR regexp_full_match(v[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND coalesce(isfinite(try_cast(v[6] AS DOUBLE)), false))
    AND (v[7] IS NULL OR regexp_full_match(v[7], '\d+') AND try_cast(v[7] AS BIGINT) IS NOT NULL)
    AND (v[9] IS NULL OR v[9] IS NOT DISTINCT FROM
         strftime(try_strptime(v[9], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
))) = 0, false) AS is_sound
FROM ({{vendor_file_fields}})
