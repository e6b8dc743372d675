SELECT
    date_trunc('week', delivered_at)::DATE AS week_start,
    count(*) AS row_count,
    count(*) FILTER (delivered_at::DATE - fiscal_year > 365) AS late_rows,
    count(*) FILTER (len(lost) > 0) AS lossy_rows
FROM typing_checks
GROUP BY ALL
