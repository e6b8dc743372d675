SELECT object_key, file_name FROM listed_files
