WITH RECURSIVE identifiers(vendor_id, kind, value) AS (
    SELECT vendor_id, 'tax', lower(regexp_replace(taxidnum, '[^A-Za-z0-9]', '', 'g'))
    FROM vendor_master
    UNION ALL
    SELECT vendor_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM vendor_master
    UNION ALL
    SELECT vendor_id, 'email', translate(regexp_replace(email, '[ \t\r\n]', '', 'g'),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM vendor_master
),
usable AS (
    SELECT * FROM identifiers WHERE length(value) >= 7
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 50
),
linked AS (
    SELECT a.vendor_id AS one, b.vendor_id AS other FROM usable a JOIN usable b USING (kind, value)
),
connected(vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM vendor_master
    UNION
    SELECT vendor_id, linked.other FROM connected JOIN linked ON linked.one = connected.other
)
SELECT vendor_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY vendor_id
