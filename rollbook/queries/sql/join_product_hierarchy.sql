SELECT product_id, product_name, subcategory_name AS product_subcategory, category_name AS product_category
FROM products
JOIN product_subcategories USING (product_subcategory_id)
JOIN product_categories USING (product_category_id)
