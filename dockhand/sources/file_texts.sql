-- Each landed file as text. The bytes are cut into ASCII runs, whole characters and maximal
-- invalid sequences; the last become U+FFFD.
WITH pieces AS (
    SELECT *, regexp_extract_all(
        hex(content),
        '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
        || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'
    ) AS pieces
    FROM landed_files
),
texts AS (
    SELECT file_path, modified_at, content, coalesce(array_to_string(
        list_transform(pieces, lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''
    ), '') AS text
    FROM pieces
)
SELECT *, regexp_extract(text, '^[^\r\n]*') AS header, regexp_replace(text, '^[^\r\n]*', '') AS body
FROM texts
