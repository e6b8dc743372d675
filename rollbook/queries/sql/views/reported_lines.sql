-- The order lines that have their header, product, subcategory and category.
SELECT
    * EXCLUDE (modified_at),
    subcategory_name AS product_subcategory,
    category_name AS product_category,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS sales_person_name
FROM order_lines
JOIN labelled_orders USING (sales_order_id)
JOIN labelled_products USING (product_id)
JOIN product_subcategories USING (product_subcategory_id)
JOIN product_categories USING (product_category_id)
LEFT JOIN sellers ON seller_id = sales_person_id
