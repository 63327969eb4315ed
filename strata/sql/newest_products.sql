-- The latest version of each product.
SELECT * FROM product_records
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pulled_at DESC, record_no DESC) = 1
