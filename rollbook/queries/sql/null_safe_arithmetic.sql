SELECT
    product_id, standard_cost, list_price,
    (list_price - standard_cost)::DOUBLE / nullif(standard_cost, 0)::DOUBLE * 100 AS markup_percent
FROM products
