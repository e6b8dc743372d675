SELECT * EXCLUDE (delivered_at, year) FROM records
