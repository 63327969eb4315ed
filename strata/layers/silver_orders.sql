-- Without ingested_at, which is the time of the load.
SELECT
    order_id,
    customer_id,
    order_date,
    product_id,
    quantity,
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    day(order_date)::INTEGER AS order_day
FROM all_lines
