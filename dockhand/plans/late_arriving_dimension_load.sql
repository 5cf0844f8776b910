WITH runs AS (
    SELECT row_number() OVER (ORDER BY run_time)::INT AS run_id, run_time
    FROM ({{half_yearly_runs}}) WHERE run_time <> TIMESTAMP '2025-07-01'
),
deltas AS ({{order_deltas}}),
seen_vendors AS (
    SELECT * FROM runs JOIN vendor_versions ON visible_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_id, vendor_id ORDER BY visible_at DESC) = 1
        AND NOT is_deleted
),
arrivals AS (
    SELECT vendor_id, arg_max_null(name, run_id) AS vendor_name, min(run_id) AS arrived_run
    FROM seen_vendors GROUP BY vendor_id
),
members AS (
    SELECT vendor_id, min(run_id) AS key_run,
           row_number() OVER (ORDER BY min(run_id), vendor_id) AS vendor_key
    FROM (SELECT vendor_id, run_id FROM seen_vendors UNION SELECT entity_id, run_id FROM deltas)
    WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT transaction_id, entity_id, total_amount, coalesce(vendor_key, 0) AS vendor_key,
       vendor_name, key_run, arrived_run
FROM deltas LEFT JOIN members ON entity_id = vendor_id LEFT JOIN arrivals USING (vendor_id)
QUALIFY run_id = max(run_id) OVER (PARTITION BY transaction_id)
