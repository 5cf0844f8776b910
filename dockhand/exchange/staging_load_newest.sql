WITH files AS ({{vendor_files}}),
newest AS (
    SELECT stamp, bool_and(is_sound) AS is_sound
    FROM files
    GROUP BY run_id, stamp
    ORDER BY max(modified_at) DESC, run_id DESC, stamp DESC
    LIMIT 1
)
SELECT * EXCLUDE (file_path, stamp)
FROM ({{vendor_records}})
WHERE stamp IN (SELECT stamp FROM newest WHERE is_sound)
