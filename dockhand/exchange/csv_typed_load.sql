SELECT * EXCLUDE (stamp) FROM ({{vendor_records}})
