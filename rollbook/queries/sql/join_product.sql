SELECT sales_order_detail_id, product_id, product_name, unit_price, list_price
FROM order_lines
JOIN products USING (product_id)
