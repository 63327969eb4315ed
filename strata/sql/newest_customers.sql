-- The latest version of each customer.
SELECT * FROM customer_records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pulled_at DESC, record_no DESC) = 1
