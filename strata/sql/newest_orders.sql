-- The latest version of each order.
SELECT * FROM order_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pulled_at DESC, record_no DESC) = 1
