WITH runs AS ({{quarterly_runs}}),
sizes AS (
    SELECT run_id, count(transaction_id) AS delta_rows, max(date_last_modified) AS newest
    FROM runs LEFT JOIN ({{order_deltas}}) USING (run_id)
    GROUP BY run_id
)
SELECT run_id,
       coalesce(max(newest) OVER earlier, TIMESTAMP '1900-01-01') AS previous_mark,
       coalesce(max(newest) OVER so_far, TIMESTAMP '1900-01-01') AS current_mark,
       delta_rows,
       coalesce(last_value(nullif(delta_rows, 0) IGNORE NULLS) OVER so_far, 0) AS staged_rows
FROM sizes
WINDOW so_far AS (ORDER BY run_id),
       earlier AS (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
