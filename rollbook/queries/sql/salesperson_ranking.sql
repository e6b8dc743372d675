WITH order_totals AS (
    SELECT sales_order_id, sales_person_id, year, sales_person_name, coalesce(sum(line_total), 0) AS total
    FROM reported_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    sales_person_id, year, sales_person_name,
    count(*) AS order_count,
    sum(total) AS revenue,
    max(total) AS largest_order,
    (rank() OVER (PARTITION BY year ORDER BY revenue DESC))::INT AS revenue_rank
FROM order_totals
GROUP BY sales_person_id, year, sales_person_name
