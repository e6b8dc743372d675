SELECT sales_order_id, status_code, order_status FROM labelled_orders
