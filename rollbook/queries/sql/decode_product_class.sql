SELECT product_id, class_code, product_class FROM labelled_products
