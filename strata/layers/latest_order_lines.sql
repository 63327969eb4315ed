SELECT order_id, line_no, customer_id, order_date, product_id, quantity, pulled_at FROM newest_lines
