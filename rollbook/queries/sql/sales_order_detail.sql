SELECT
    sales_order_id, order_date, due_date, ship_date, order_status, sales_person_name, sales_order_detail_id,
    order_qty, unit_price, unit_price_discount, line_total,
    sum(line_total) OVER (PARTITION BY sales_order_id) AS sales_order_total,
    territory_name, territory_group, country_region_name, product_name, standard_cost, list_price,
    days_to_manufacture, product_line, product_class, product_style, product_subcategory, product_category
FROM reported_lines
