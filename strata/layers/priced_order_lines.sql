SELECT
    order_id,
    line_no,
    customer_id,
    product_id,
    quantity,
    order_date,
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    category,
    price,
    amount::DECIMAL(31, 2) AS line_total
FROM priced_lines
