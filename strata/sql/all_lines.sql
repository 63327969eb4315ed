-- The lines with all three keys, from every copy of every order.
SELECT record_no, pulled_at, order_id, line_no::INTEGER AS line_no, customer_id, order_date, line.*
FROM (SELECT *, unnest(products) AS line, generate_subscripts(products, 1) AS line_no FROM order_records)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND line.product_id IS NOT NULL
