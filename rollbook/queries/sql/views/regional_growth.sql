SELECT
    region, year,
    coalesce(sum(total_apprentice_number), 0)::BIGINT AS total_apprentices,
    lag(total_apprentices) OVER (PARTITION BY region ORDER BY year NULLS LAST) AS previous_total,
    (total_apprentices - previous_total) / nullif(previous_total, 0) * 100 AS yoy_growth_percent
FROM labelled_records
GROUP BY region, year
