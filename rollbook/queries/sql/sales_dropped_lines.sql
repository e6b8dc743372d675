SELECT
    sales_order_detail_id, sales_order_id, product_id, line_total,
    CASE
        WHEN order_headers.sales_order_id IS NULL THEN 'no_header'
        WHEN products.product_id IS NULL THEN 'no_product'
        WHEN product_subcategories.product_subcategory_id IS NULL THEN 'no_subcategory'
        ELSE 'no_category'
    END AS reason
FROM order_lines
ANTI JOIN reported_lines USING (sales_order_detail_id)
LEFT JOIN order_headers USING (sales_order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN product_subcategories USING (product_subcategory_id)
