SELECT custom_form_id, 'Column_2' AS column_2, custom_form_name, type, 'Last_column' AS last_column
FROM ({{custom_form_records}})
