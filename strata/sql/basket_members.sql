-- The distinct products of each order.
SELECT DISTINCT order_id, product_id FROM newest_lines
