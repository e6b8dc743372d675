SELECT
    *,
    year(order_date)::INT AS year,
    MAP {1: 'In Process', 2: 'Approved', 3: 'Backordered', 4: 'Rejected', 5: 'Shipped', 6: 'Cancelled'}[status_code]
        AS order_status
FROM order_headers
