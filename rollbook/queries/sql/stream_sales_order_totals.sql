SELECT sales_order_id, order_date, order_status, count(*) AS line_count, sum(line_total) AS sales_order_total
FROM reported_lines
GROUP BY ALL
