-- refresh vendor exposure
-- merge by: vendor_id
-- ranges of vendor_range_totals: touched_vendors.vendor_id
WITH totals AS (
    SELECT vendor_id, sum(orders) AS orders, sum(unbilled) AS unbilled
    FROM vendor_range_totals
    GROUP BY vendor_id
)
SELECT vendor_id, name, creditlimit, coalesce(orders, 0) AS orders, unbilled,
       unbilled > creditlimit AS is_over_limit
FROM touched_vendors LEFT JOIN totals USING (vendor_id) LEFT JOIN vendors USING (vendor_id)
