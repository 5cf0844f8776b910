SELECT item_id, i.name
FROM item_master i
JOIN item_subsidiary_map USING (item_id)
JOIN subsidiaries s USING (subsidiary_id)
WHERE s.name = 'Orvane Southern Limited'
