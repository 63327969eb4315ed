SELECT sold.*, title, category, price, (total_quantity_sold * price)::DECIMAL(32, 2) AS total_revenue
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold, count(DISTINCT order_id) AS total_orders
    FROM all_lines
    GROUP BY product_id
) sold
LEFT JOIN product_records USING (product_id)
