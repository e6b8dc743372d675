SELECT * EXCLUDE (delivered_at, year) FROM records WHERE year = 2020
