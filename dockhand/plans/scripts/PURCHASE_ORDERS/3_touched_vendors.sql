-- find touched vendors
SELECT CAST(entity_id AS BIGINT) AS vendor_id
FROM staged_purchase_orders
WHERE entity_id IS NOT NULL
UNION
SELECT entity_id
FROM replaced_purchase_orders
WHERE entity_id IS NOT NULL
UNION
SELECT vendor_id
FROM vendor_exposure exposure JOIN vendors USING (vendor_id)
WHERE (exposure.name, exposure.creditlimit) IS DISTINCT FROM (vendors.name, vendors.creditlimit)
