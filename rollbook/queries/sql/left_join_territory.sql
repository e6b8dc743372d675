SELECT seller_id AS sales_person_id, territory_group, country_region_name, territory_name FROM sellers
