SELECT business_entity_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS sales_person_name FROM persons
