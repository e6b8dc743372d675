SELECT product_id, line_code, product_line FROM labelled_products
