SELECT
    product_subcategory_id, year, product_subcategory, product_category,
    coalesce(sum(line_total), 0) AS revenue,
    lag(revenue) OVER (PARTITION BY product_subcategory_id ORDER BY year NULLS LAST) AS previous_revenue,
    (revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0)::DOUBLE * 100 AS yoy_growth_percent
FROM reported_lines
GROUP BY product_subcategory_id, year, product_subcategory, product_category
