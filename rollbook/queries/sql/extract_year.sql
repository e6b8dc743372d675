SELECT stored.fiscal_year AS stored_value, year(fiscal_year)::INT AS read_as, count(*) AS row_count
FROM delivered_typed
GROUP BY ALL
