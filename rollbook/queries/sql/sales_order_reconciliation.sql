WITH every_line AS (
    SELECT sales_order_id, count(*) AS line_count, sum(line_total) AS total FROM order_lines GROUP BY ALL
),
reported AS (
    SELECT sales_order_id, count(*) AS line_count, sum(line_total) AS total FROM reported_lines GROUP BY ALL
)
SELECT
    sales_order_id,
    coalesce(every_line.line_count, 0) AS all_lines,
    coalesce(reported.line_count, 0) AS reported_lines,
    coalesce(every_line.total, 0) AS full_total,
    coalesce(reported.total, 0) AS reported_total,
    CASE
        WHEN order_headers.sales_order_id IS NULL THEN 'no_header'
        WHEN every_line.line_count IS NULL THEN 'no_lines'
        WHEN reported.line_count IS NULL THEN 'all_dropped'
        WHEN reported.line_count < every_line.line_count THEN 'some_dropped'
        ELSE 'complete'
    END AS finding
FROM order_headers
FULL JOIN every_line USING (sales_order_id)
LEFT JOIN reported USING (sales_order_id)
