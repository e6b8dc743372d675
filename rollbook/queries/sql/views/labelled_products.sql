SELECT
    *,
    MAP {'R': 'Road', 'M': 'Mountain', 'T': 'Touring', 'S': 'Standard'}[rtrim(line_code, ' ')] AS product_line,
    MAP {'H': 'High', 'M': 'Medium', 'L': 'Low'}[rtrim(class_code, ' ')] AS product_class,
    MAP {'W': 'Womens', 'M': 'Mens', 'U': 'Universal'}[rtrim(style_code, ' ')] AS product_style
FROM products
