WITH spells AS (
    SELECT state, min(start_date) AS begins, least(max(exit_date), max(fiscal_year)) AS ends
    FROM records
    WHERE apprentice_number IS NOT NULL
    GROUP BY apprentice_number, state
    HAVING max(fiscal_year) IS NOT NULL AND ends >= begins
),
months AS (
    SELECT
        state, begins,
        unnest(generate_series(date_trunc('month', begins), ends, INTERVAL 1 MONTH))::DATE AS month_start
    FROM spells
)
SELECT state, month_start, count(*) AS active, count(*) FILTER (month_start <= begins) AS started
FROM months
GROUP BY ALL
