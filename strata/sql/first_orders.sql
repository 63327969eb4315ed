-- Each order as it was first booked.
SELECT * FROM order_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pulled_at, record_no) = 1
