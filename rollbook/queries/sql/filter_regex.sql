SELECT object_key, modified_at, size_bytes FROM listed_files WHERE kind = 'extract'
