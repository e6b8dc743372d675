SELECT seller_id AS sales_person_id, first_name, last_name FROM sellers
