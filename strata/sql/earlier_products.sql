-- The latest version of each product before the newest pull of orders.
SELECT * FROM product_records
WHERE pulled_at < (SELECT max(pulled_at) FROM order_records)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pulled_at DESC, record_no DESC) = 1
