SELECT
    apprentice_number, start_date, fiscal_year, delivered_at, year,
    (year - year(start_date) + 1)::INT AS training_year,
    delivered_at::DATE - fiscal_year > 365 AS is_late
FROM records
