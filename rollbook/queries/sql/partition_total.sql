SELECT
    sales_order_detail_id, sales_order_id, line_total,
    sum(line_total) OVER (PARTITION BY sales_order_id) AS sales_order_total
FROM order_lines
