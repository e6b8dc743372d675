SELECT
    state, occupation,
    count(*)::INT AS years_observed,
    max(year) + 1 AS forecast_year,
    regr_slope(row_count, year) AS slope,
    greatest(regr_intercept(row_count, year) + slope * forecast_year, 0) AS forecast
FROM (SELECT state, occupation, year, count(*) AS row_count FROM records GROUP BY ALL)
WHERE state IS NOT NULL AND occupation IS NOT NULL AND year IS NOT NULL
GROUP BY state, occupation
HAVING years_observed >= 3
