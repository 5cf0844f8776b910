WITH islands AS (
    SELECT *, batch_no - row_number() OVER (
        PARTITION BY vendor_id, name, creditlimit, payment_terms_id, isinactive ORDER BY batch_no
    ) AS island
    FROM ({{vendor_snapshots}})
),
periods AS (
    SELECT vendor_id, name, creditlimit, payment_terms_id, isinactive, island,
           min(stamp) AS valid_from, max(batch_no) AS last_batch
    FROM islands
    GROUP BY ALL
)
SELECT vendor_id, row_number() OVER (PARTITION BY vendor_id ORDER BY valid_from)::INT AS version,
       name, creditlimit, payment_terms_id, isinactive, valid_from, stamp AS valid_to,
       stamp IS NULL AS is_current
FROM periods LEFT JOIN ({{sound_batches}}) ON batch_no = last_batch + 1
