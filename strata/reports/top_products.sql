SELECT
    (row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product_id))::INTEGER AS rank_no,
    sold.*,
    title,
    category,
    price,
    (total_quantity_sold * price)::DECIMAL(32, 2) AS total_revenue
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold, count(DISTINCT order_id) AS total_orders
    FROM newest_lines
    GROUP BY product_id
) sold
LEFT JOIN newest_products USING (product_id)
QUALIFY rank_no <= 5
