SELECT file_path, stamp, v[1]::INT AS run_id, v[2]::BIGINT AS vendor_id, v[3] AS name,
       v[4] AS billaddress, v[5] AS zipcode, v[6]::DOUBLE AS creditlimit,
       v[7]::BIGINT AS payment_terms_id, v[8] AS isinactive, v[9]::TIMESTAMP AS date_last_modified
FROM (SELECT file_path, stamp, unnest(records) AS v FROM ({{vendor_files}}) WHERE is_sound)
