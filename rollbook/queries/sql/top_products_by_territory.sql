SELECT
    territory_id, year, product_id, product_name,
    coalesce(sum(order_qty), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0) AS revenue,
    (rank() OVER (PARTITION BY territory_id, year ORDER BY units DESC))::INT AS product_rank
FROM reported_lines
GROUP BY territory_id, year, product_id, product_name
QUALIFY product_rank <= 10
