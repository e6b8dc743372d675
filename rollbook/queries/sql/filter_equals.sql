SELECT * EXCLUDE (delivered_at, year) FROM records WHERE state = 'MA' AND occupation = 'Electrician'
