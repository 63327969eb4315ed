SELECT
    grain,
    CASE WHEN grain <> 'all' THEN year(order_date)::INTEGER END AS order_year,
    CASE WHEN grain IN ('day', 'month') THEN month(order_date)::INTEGER END AS order_month,
    CASE WHEN grain = 'day' THEN day(order_date)::INTEGER END AS order_day,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS buyers,
    sum(quantity)::BIGINT AS total_items,
    sum(amount) AS total_revenue
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM priced_lines)
GROUP BY ALL
