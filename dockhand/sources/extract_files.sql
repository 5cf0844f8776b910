WITH named AS (
    SELECT *, regexp_extract(
        file_path, '^(\d\d-\d\d-\d{4})/([A-Z_]+)-RunID-(\d+)-(\d{14})\.\d+\.csv$',
        ['day', 'entity', 'run', 'stamp']
    ) AS path
    FROM ({{file_texts}})
)
SELECT *, try_strptime(path.day, '%d-%m-%Y')::DATE AS extract_date, path.entity AS entity,
       try_cast(path.run AS INT) AS run_id, try_strptime(path.stamp, '%d%m%Y%H%M%S') AS stamp
FROM named
WHERE extract_date IS NOT NULL AND stamp IS NOT NULL AND run_id IS NOT NULL
