SELECT object_key, modified_at, size_bytes FROM listed_files WHERE starts_with(object_key, 'raw_excel_data/')
