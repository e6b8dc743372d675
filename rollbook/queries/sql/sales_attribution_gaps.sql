WITH marked AS (
    SELECT
        *,
        CASE
            WHEN sales_person_id IS NULL THEN 'no_salesperson'
            WHEN seller_id IS NULL THEN 'unknown_salesperson'
        END AS gap
    FROM reported_lines
)
SELECT
    year,
    coalesce(gap, CASE WHEN employee_id IS NULL THEN 'not_employee' WHEN person_id IS NULL THEN 'no_person' END, 'none')
        AS name_gap,
    coalesce(
        gap,
        CASE WHEN territory_id IS NULL THEN 'no_territory' WHEN country_region_code IS NULL THEN 'no_country' END,
        'none'
    ) AS place_gap,
    count(DISTINCT sales_order_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(line_total), 0) AS revenue
FROM marked
GROUP BY ALL
