WITH order_totals AS (
    SELECT
        sales_order_id, order_status,
        order_date::DATE AS ordered,
        due_date::DATE AS due,
        ship_date::DATE AS shipped,
        coalesce(sum(line_total), 0) AS total
    FROM reported_lines
    GROUP BY ALL
)
SELECT
    date_trunc('month', ordered)::DATE AS month_start,
    order_status,
    count(*) AS order_count,
    sum(total) AS revenue,
    count(shipped) AS shipped_orders,
    count(*) FILTER (shipped > due) AS late_orders,
    avg(shipped - ordered) AS mean_days_to_ship
FROM order_totals
GROUP BY ALL
