SELECT file_path, v[9] AS printed, try_strptime(v[9], '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT file_path, unnest(records) AS v FROM ({{vendor_file_fields}}))
QUALIFY bool_and(len(v) = 9) OVER (PARTITION BY file_path)
