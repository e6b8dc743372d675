SELECT * EXCLUDE (delivered_at, year) FROM records ORDER BY ALL NULLS LAST LIMIT 6
