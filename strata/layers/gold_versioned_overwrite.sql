WITH versions AS (
    SELECT 0::BIGINT AS table_version, customer_id, order_id, quantity, quantity * price AS amount
    FROM earlier_lines LEFT JOIN earlier_products USING (product_id)
    UNION ALL SELECT 1, customer_id, order_id, quantity, amount FROM priced_lines
)
SELECT
    table_version,
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items,
    sum(amount) AS total_revenue
FROM versions
GROUP BY ALL
