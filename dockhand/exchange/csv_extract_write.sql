SELECT vendor_id, array_to_string(list_transform(
    ['1', vendor_id::VARCHAR, name, billaddress, zipcode, comments,
     strftime(date_last_modified, '%Y-%m-%d %H:%M:%S')],
    lambda value: coalesce('"' || regexp_replace(value, '["\\]', '\\\0', 'g') || '"', '')
), ',') AS record
FROM vendor_master
