SELECT location_id, address, regexp_replace(address, '[\r\n]', '\\\0', 'g') AS marked_address
FROM locations
