SELECT object_key, octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS md5 FROM stored_files
