SELECT vendor_id, regexp_replace(billaddress, '[\r\n]', ' ', 'g') AS billaddress FROM vendor_master
