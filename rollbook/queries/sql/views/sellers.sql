-- Each salesperson with whatever can be reached from them.
SELECT
    seller.business_entity_id AS seller_id,
    staff.business_entity_id AS employee_id,
    persons.business_entity_id AS person_id,
    first_name,
    last_name,
    sales_territories.territory_id,
    territory_name,
    territory_group,
    country_regions.country_region_code,
    country_region_name
FROM sales_people AS seller
LEFT JOIN employees AS staff ON staff.business_entity_id = seller.business_entity_id
LEFT JOIN persons ON persons.business_entity_id = staff.business_entity_id
LEFT JOIN sales_territories ON sales_territories.territory_id = seller.territory_id
LEFT JOIN country_regions ON country_regions.country_region_code = sales_territories.country_region_code
