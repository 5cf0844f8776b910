WITH snapshots AS ({{vendor_snapshots}}),
compared AS (
    SELECT coalesce(n.batch_no, o.batch_no + 1) AS batch_no,
           coalesce(n.vendor_id, o.vendor_id) AS vendor_id,
           CASE WHEN o.vendor_id IS NULL THEN 'insert' WHEN n.vendor_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           concat_ws(',',
               if(o.name IS DISTINCT FROM n.name, 'name', NULL),
               if(o.billaddress IS DISTINCT FROM n.billaddress, 'billaddress', NULL),
               if(o.zipcode IS DISTINCT FROM n.zipcode, 'zipcode', NULL),
               if(o.creditlimit IS DISTINCT FROM n.creditlimit, 'creditlimit', NULL),
               if(o.payment_terms_id IS DISTINCT FROM n.payment_terms_id, 'payment_terms_id', NULL),
               if(o.isinactive IS DISTINCT FROM n.isinactive, 'isinactive', NULL)
           ) AS differing
    FROM snapshots o FULL JOIN snapshots n
        ON n.vendor_id = o.vendor_id AND n.batch_no = o.batch_no + 1
)
SELECT stamp, vendor_id, change, if(change = 'update', differing, NULL) AS changed_columns
FROM compared JOIN ({{sound_batches}}) USING (batch_no)
WHERE batch_no > 1 AND (change <> 'update' OR differing <> '')
