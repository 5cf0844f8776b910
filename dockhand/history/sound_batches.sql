SELECT stamp, row_number() OVER (ORDER BY stamp) AS batch_no
FROM ({{vendor_files}})
GROUP BY stamp
HAVING bool_and(is_sound)
