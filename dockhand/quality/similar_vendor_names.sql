-- By brute force, and so only for small tables.
WITH names AS (
    SELECT vendor_id, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS text
    FROM vendor_master WHERE length(text) >= 10
)
SELECT a.vendor_id, b.vendor_id AS other_vendor_id, levenshtein(a.text, b.text)::INT AS distance
FROM names a JOIN names b ON a.vendor_id < b.vendor_id AND abs(length(a.text) - length(b.text)) <= 2
WHERE distance <= if(least(length(a.text), length(b.text)) >= 20, 2, 1)
