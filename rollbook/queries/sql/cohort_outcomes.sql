WITH apprentices AS (
    SELECT
        year(start_date)::INT AS start_year,
        occupation,
        CASE
            WHEN bool_or(apprentice_status_code = 'CO') OVER own THEN 'completed'
            WHEN bool_or(apprentice_status_code = 'CA') OVER own THEN 'cancelled'
            ELSE 'ongoing'
        END AS outcome
    FROM records
    WHERE apprentice_number IS NOT NULL
    WINDOW own AS (PARTITION BY apprentice_number)
    QUALIFY 1 = row_number() OVER (own ORDER BY fiscal_year NULLS LAST, start_date NULLS LAST, occupation NULLS LAST)
)
SELECT
    start_year, occupation,
    count(*) AS apprentices,
    count(*) FILTER (outcome = 'completed') AS completed,
    count(*) FILTER (outcome = 'cancelled') AS cancelled,
    count(*) FILTER (outcome = 'ongoing') AS ongoing,
    completed / nullif(completed + cancelled, 0) AS completion_rate
FROM apprentices
GROUP BY start_year, occupation
