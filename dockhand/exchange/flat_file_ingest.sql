SELECT * FROM ({{custom_form_records}})
