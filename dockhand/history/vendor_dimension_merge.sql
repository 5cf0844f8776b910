WITH newest AS (
    SELECT *, min(stamp) OVER (PARTITION BY vendor_id) AS first_seen
    FROM ({{vendor_snapshots}})
    QUALIFY stamp = max(stamp) OVER (PARTITION BY vendor_id)
)
SELECT vendor_id, row_number() OVER (ORDER BY first_seen, vendor_id) AS vendor_key, name,
       creditlimit, payment_terms_id, isinactive, first_seen, stamp AS last_seen,
       stamp < (SELECT max(stamp) FROM ({{sound_batches}})) AS is_deleted
FROM newest
