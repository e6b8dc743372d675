SELECT
    product_category, product_line, product_class, product_style,
    count(*) AS line_count,
    count(*) FILTER (is_costed) AS costed_lines,
    coalesce(sum(line_total) FILTER (is_costed), 0) AS revenue,
    coalesce(sum(order_qty * standard_cost) FILTER (is_costed), 0)::DECIMAL(38, 6) AS total_cost,
    (revenue - total_cost)::DOUBLE / nullif(revenue, 0)::DOUBLE * 100 AS margin_percent
FROM (
    SELECT *, line_total IS NOT NULL AND order_qty IS NOT NULL AND standard_cost IS NOT NULL AS is_costed
    FROM reported_lines
)
GROUP BY product_category, product_line, product_class, product_style
