-- apply changes
SELECT * FROM vendors LEFT ANTI JOIN vendor_changes USING (vendor_id)
UNION ALL
SELECT *, :run_id AS changed_in_run FROM vendor_changes
