SELECT object_key, output_key FROM listed_files WHERE kind = 'workbook'
