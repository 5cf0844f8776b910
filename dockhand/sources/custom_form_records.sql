WITH syntax AS (SELECT '("(?:[^"]|"")*"|[^",\r\n]*)' AS field),
records AS (
    SELECT unnest(regexp_extract_all(body, '\n' || concat_ws(',', field, field, field), 1)) AS a,
           unnest(regexp_extract_all(body, '\n' || concat_ws(',', field, field, field), 2)) AS b,
           unnest(regexp_extract_all(body, '\n' || concat_ws(',', field, field, field), 3)) AS c
    FROM ({{file_texts}}), syntax
    WHERE regexp_full_match(file_path, 'inbox/CUSTOM_FORM\.\d+\.csv')
      AND replace(header, '"', '') = 'Custom Form Id,Custom Form Name,Type'
      AND regexp_full_match(body, '(?:\r?\n(?:' || concat_ws(',', field, field, field) || ')?)*')
),
unquoted AS (
    SELECT list_transform([a, b, c], lambda field: nullif(
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
    )) AS v
    FROM records
)
SELECT v[1] AS custom_form_id, v[2] AS custom_form_name, v[3] AS type FROM unquoted
