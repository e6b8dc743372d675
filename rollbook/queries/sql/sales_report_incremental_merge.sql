WITH marked AS (
    SELECT
        *,
        sales_order_detail_id IN (SELECT sales_order_detail_id FROM order_lines WHERE modified_at < '2024-01-01')
            AND sales_order_id IN (SELECT sales_order_id FROM order_headers WHERE modified_at < '2024-01-01')
            AS is_early
    FROM reported_lines
)
SELECT
    sales_order_detail_id, sales_order_id, line_total,
    sum(line_total) OVER own_order AS sales_order_total,
    CASE
        WHEN NOT is_early THEN 'inserted'
        WHEN sum(if(is_early, line_total, NULL)) OVER own_order IS DISTINCT FROM sales_order_total THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM marked
WINDOW own_order AS (PARTITION BY sales_order_id)
