SELECT * EXCLUDE (delivered_at, year) FROM labelled_records
