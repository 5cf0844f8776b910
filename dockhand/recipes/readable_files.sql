SELECT file_path, text FROM ({{file_texts}})
