WITH batches AS ({{sound_batches}}),
dated AS (
    SELECT *, (SELECT max(stamp) FROM batches WHERE stamp <= create_date) AS snapshot_at
    FROM ({{current_orders}})
)
SELECT transaction_id, entity_id, snapshot_at, vendor_id IS NOT NULL AS vendor_found,
       name AS vendor_name, creditlimit, isinactive
FROM dated LEFT JOIN ({{vendor_snapshots}}) ON stamp = snapshot_at AND vendor_id = entity_id
