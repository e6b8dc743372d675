WITH totals AS (
    SELECT region, year, occupation, coalesce(sum(total_apprentice_number), 0) AS total
    FROM records
    WHERE year IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT region, year, lag(year) OVER series AS previous_year, lag(sum(total)) OVER series AS previous_total
    FROM totals
    GROUP BY region, year
    WINDOW series AS (PARTITION BY region ORDER BY year)
),
changes AS (
    SELECT steps.*, occupation, sum(if(totals.year = steps.year, total, -total))::BIGINT AS total_change
    FROM steps
    JOIN totals ON totals.region IS NOT DISTINCT FROM steps.region AND totals.year IN (steps.year, previous_year)
    WHERE previous_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    region, year, occupation, previous_year, total_change,
    (rank() OVER (PARTITION BY region, year ORDER BY abs(total_change) DESC))::INT AS driver_rank,
    total_change / nullif(previous_total, 0) * 100 AS growth_points
FROM changes
WHERE total_change <> 0
QUALIFY driver_rank <= 5
