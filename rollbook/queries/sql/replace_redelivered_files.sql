SELECT * EXCLUDE (year) FROM records QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
