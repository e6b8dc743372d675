SELECT sales_order_detail_id, sales_order_id, order_date, due_date, ship_date, line_total
FROM order_lines
JOIN order_headers USING (sales_order_id)
