SELECT DISTINCT * EXCLUDE (source_file, delivered_at, year) FROM records
