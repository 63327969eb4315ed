SELECT
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items,
    sum(amount) AS total_revenue
FROM paired_lines
GROUP BY customer_id
