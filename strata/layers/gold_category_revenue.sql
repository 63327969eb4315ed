SELECT
    category,
    sum(amount) AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold,
    count(DISTINCT order_id) AS total_orders
FROM paired_lines
GROUP BY category
