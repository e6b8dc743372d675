SELECT
    year, state,
    count(*) AS apprentices,
    (row_number() OVER (ORDER BY state NULLS LAST, year NULLS LAST))::INT AS sort_position
FROM records
GROUP BY year, state
