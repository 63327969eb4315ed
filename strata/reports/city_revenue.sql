SELECT
    city,
    category,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT order_id) AS total_orders,
    sum(amount) AS total_revenue
FROM priced_lines LEFT JOIN newest_customers USING (customer_id)
GROUP BY ALL
