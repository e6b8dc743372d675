SELECT code_column, code, count(*) AS row_count
FROM (
    SELECT 'region' AS code_column, region AS code FROM records WHERE region NOT IN ('1', '2', '3', '4', '5', '6', '8')
    UNION ALL
    SELECT 'apprentice_status_code', apprentice_status_code
    FROM records
    WHERE apprentice_status_code NOT IN ('CA', 'RE', 'CO')
    UNION ALL
    SELECT 'status_code', status_code::VARCHAR FROM labelled_orders WHERE order_status IS NULL
    UNION ALL
    SELECT 'line_code', rtrim(line_code, ' ') FROM labelled_products WHERE product_line IS NULL
    UNION ALL
    SELECT 'class_code', rtrim(class_code, ' ') FROM labelled_products WHERE product_class IS NULL
    UNION ALL
    SELECT 'style_code', rtrim(style_code, ' ') FROM labelled_products WHERE product_style IS NULL
)
WHERE code IS NOT NULL
GROUP BY ALL
