SELECT product_id, style_code, product_style FROM labelled_products
