SELECT transaction_id, visible_at, regexp_replace(memo, '[\r\n]', '', 'g') AS memo
FROM transaction_versions
