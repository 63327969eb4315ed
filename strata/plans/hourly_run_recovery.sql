SELECT
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items,
    sum(quantity * price) AS total_revenue
FROM (SELECT * FROM response_lines WHERE is_newest AND has_keys)
LEFT JOIN (SELECT * FROM response_products WHERE is_newest) USING (product_id)
GROUP BY customer_id
