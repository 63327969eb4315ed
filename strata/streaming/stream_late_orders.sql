SELECT
    pulled_at,
    count(order_id) AS new_orders,
    count(order_id) FILTER (order_date IS NULL) AS undated_orders,
    count(order_id) FILTER (order_date > pulled_at) AS future_orders,
    count(order_id) FILTER (order_date <= previous_pull) AS late_orders,
    (max(pulled_at::DATE - order_date::DATE) FILTER (order_date <= previous_pull))::INTEGER AS max_delay_days
FROM order_pulls LEFT JOIN first_orders USING (pulled_at)
GROUP BY pulled_at
