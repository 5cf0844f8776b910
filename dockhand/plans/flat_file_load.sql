SELECT 1 AS run_id, custom_form_name, type, custom_form_id FROM ({{custom_form_records}})
