-- What each run sees in `runs(run_id, run_time)`, which the including statement defines. `mark` is
-- where a fact of the document's type stands when that run starts.
WITH seen AS (
    SELECT * FROM runs JOIN transaction_versions ON visible_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, transaction_id ORDER BY visible_at DESC) = 1
)
SELECT *, greatest(
    (SELECT max(date_last_modified) FROM seen earlier
     WHERE earlier.run_time < s.run_time AND earlier.transaction_type = s.transaction_type),
    TIMESTAMP '1900-01-01'
) AS mark
FROM seen s
