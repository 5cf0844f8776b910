-- find changed rows
WITH incoming AS (
    SELECT CAST(vendor_id AS BIGINT) AS vendor_id,
           name,
           full_name,
           email,
           phone,
           billaddress,
           zipcode,
           country,
           comments,
           taxidnum,
           isinactive,
           creditlimit,
           CAST(payment_terms_id AS BIGINT) AS payment_terms_id,
           currency,
           line_of_business,
           subsidiary,
           subsidiary_name,
           vendor_type,
           CAST(create_date AS TIMESTAMP_NTZ) AS create_date,
           CAST(date_last_modified AS TIMESTAMP_NTZ) AS date_last_modified
    FROM staged_vendors
),
known AS (
    SELECT * EXCEPT (is_retired, changed_in_run) FROM vendors WHERE NOT is_retired
)
SELECT *, false AS is_retired FROM (SELECT * FROM incoming EXCEPT SELECT * FROM known)
UNION ALL
SELECT *, true AS is_retired FROM known LEFT ANTI JOIN incoming USING (vendor_id)
