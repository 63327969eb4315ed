SELECT order_id, customer_id, order_date, product_id, quantity FROM landed_order_lines
