-- The steps of `runs(run_id, cutoff, archived_before, archived_after)`, which the including
-- statement defines. The last two are the cutoffs that have taken effect before and after a run.
WITH documents AS (
    SELECT d.closed, d.payment_terms_id IS NULL AND v.payment_terms_id IS NOT NULL AS gets_terms,
           CASE WHEN transaction_type IS NOT NULL AND d.currency_id IS NOT NULL
                THEN {kind: transaction_type, currency: d.currency_id} END AS pair
    FROM ({{current_documents}}) d LEFT JOIN vendor_master v ON vendor_id = entity_id
),
counts AS (
    SELECT run_id,
           count(*) FILTER (gets_terms AND run_id = 1) AS filled,
           count(*) FILTER (closed < cutoff AND closed >= archived_before) AS moved,
           count(DISTINCT pair) FILTER (closed < cutoff AND closed >= archived_before) AS recounted,
           count(*) FILTER (closed < archived_after) AS archived,
           count(gets_terms) - archived AS remaining,
           count(DISTINCT pair) FILTER (closed < archived_after) AS pairs
    FROM runs LEFT JOIN documents ON true GROUP BY run_id
)
SELECT run_id, unnest([1, 2, 3, 4]) AS step_no,
       unnest(['fill terms', 'archive', 'purge', 'totals']) AS label,
       unnest([filled, moved, moved, recounted]) AS affected_rows,
       unnest([remaining, archived, remaining, pairs]) AS table_rows
FROM counts
