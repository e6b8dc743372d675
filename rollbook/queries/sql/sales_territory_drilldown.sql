SELECT
    year,
    (3 - grouping(territory_group) - grouping(country_region_name) - grouping(territory_name))::INT AS depth,
    territory_group, country_region_name, territory_name,
    count(DISTINCT sales_order_id) AS order_count,
    coalesce(sum(order_qty), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0) AS revenue
FROM reported_lines
GROUP BY year, ROLLUP (territory_group, country_region_name, territory_name)
