WITH totals AS (
    SELECT
        region, year,
        count(*) FILTER (is_late) AS late_rows,
        coalesce(sum(total_apprentice_number) FILTER (NOT is_late), 0)::BIGINT AS on_time_total,
        coalesce(sum(total_apprentice_number), 0)::BIGINT AS final_total
    FROM (SELECT *, delivered_at::DATE - fiscal_year > 365 AS is_late FROM records WHERE year IS NOT NULL)
    GROUP BY ALL
)
SELECT
    *,
    (on_time_total / nullif(lag(on_time_total) OVER series, 0) - 1) * 100 AS on_time_growth_percent,
    (final_total / nullif(lag(final_total) OVER series, 0) - 1) * 100 AS final_growth_percent
FROM totals
WINDOW series AS (PARTITION BY region ORDER BY year)
