SELECT file_path, run_id,
       CASE WHEN replace(header, '"', '') = 'RunID,VENDOR_ID,NAME,BILLADDRESS,ZIPCODE,CREDITLIMIT,'
                 || 'PAYMENT_TERMS_ID,ISINACTIVE,DATE_LAST_MODIFIED' THEN 'expected'
            WHEN len(string_split(header, ',')) = 9 THEN 'renamed'
            ELSE 'other' END AS header_kind,
       is_sound,
       CASE WHEN is_sound THEN len(records) END AS records,
       encode(text) <> content AS has_invalid_utf8
FROM ({{vendor_files}})
