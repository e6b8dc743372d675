SELECT sales_order_id, sales_person_id, territory_id
FROM order_headers
LEFT JOIN sales_people ON business_entity_id = sales_person_id
