WITH seen AS (
    SELECT DISTINCT apprentice_number, year, min(year) OVER (PARTITION BY apprentice_number) AS first_year
    FROM records
    WHERE apprentice_number IS NOT NULL AND year IS NOT NULL
),
cohorts AS (
    SELECT first_year, count(DISTINCT apprentice_number) AS cohort_size FROM seen GROUP BY ALL
)
SELECT first_year, year - first_year AS years_later, count(*) AS apprentices, count(*) / cohort_size AS retained_share
FROM seen
JOIN cohorts USING (first_year)
GROUP BY first_year, year, cohort_size
