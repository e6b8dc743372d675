SELECT object_key, stem FROM listed_files
