SELECT DISTINCT * EXCLUDE (file_path)
FROM ({{vendor_records}}) JOIN ({{sound_batches}}) USING (stamp)
WHERE vendor_id IS NOT NULL
