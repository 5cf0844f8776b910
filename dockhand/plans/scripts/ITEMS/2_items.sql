-- apply changes
SELECT * FROM items LEFT ANTI JOIN item_changes USING (item_id)
UNION ALL
SELECT *, :run_id AS changed_in_run FROM item_changes
