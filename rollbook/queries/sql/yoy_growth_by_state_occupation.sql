SELECT
    state, occupation, year,
    coalesce(sum(total_apprentice_number), 0)::BIGINT AS total_apprentices,
    lag(year) OVER series AS previous_year,
    lag(total_apprentices) OVER series AS previous_total,
    (total_apprentices - previous_total) / nullif(previous_total, 0) * 100 AS yoy_growth_percent
FROM records
GROUP BY state, occupation, year
WINDOW series AS (PARTITION BY state, occupation ORDER BY year NULLS LAST)
