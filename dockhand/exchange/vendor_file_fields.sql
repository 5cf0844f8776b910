-- The vendor extracts, each with its records as lists of values; null where the quoting is broken.
SELECT *, CASE
    WHEN text <> '' AND regexp_full_match(
        body, '(?s)(?:\r?\n(?:"(?:[^"\\]|\\.)*")?(?:,(?:"(?:[^"\\]|\\.)*")?)*)*'
    ) THEN list_transform(
        regexp_extract_all(
            regexp_replace(body, '\r?\n$', ''), '(?s)\n((?:"(?:[^"\\]|\\.)*"|,)*)', 1
        ),
        lambda record: list_transform(
            regexp_extract_all(record || ',', '(?s)(?:"(?:[^"\\]|\\.)*")?,'),
            lambda field: CASE WHEN field <> ','
                THEN regexp_replace(field[2:-3], '(?s)\\(.)', '\1', 'g') END
        )
    )
END AS records
FROM ({{extract_files}})
WHERE entity = 'VENDORS'
