SELECT item_id, i.vendor_id, v.name AS vendor_name, v.country AS vendor_country
FROM item_master i LEFT JOIN vendor_master v ON v.vendor_id = i.vendor_id
