SELECT order_id, customer_id, date_text AS order_date, len(products)::INTEGER AS line_count, units
FROM (SELECT DISTINCT order_id, customer_id, date_text, products, units FROM order_records)
WHERE order_id IS NOT NULL
