SELECT
    product_id,
    title,
    category,
    price,
    coalesce(orders, 0) AS total_orders,
    units AS total_quantity_sold,
    (units * price)::DECIMAL(32, 2) AS total_revenue,
    CASE WHEN orders IS NULL THEN 'unsold' WHEN record_no IS NULL THEN 'unlisted' ELSE 'sold' END AS status
FROM newest_products
FULL JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM newest_lines
    GROUP BY product_id
) USING (product_id)
