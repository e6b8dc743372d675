SELECT product_id AS stored_value, product_id::VARCHAR AS read_as, count(*) AS row_count FROM order_lines GROUP BY ALL
