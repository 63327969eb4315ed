WITH results (pulled_at, check_name, failed) AS (
    SELECT pulled_at, 'bad_date', order_date IS NULL FROM all_lines
    UNION ALL SELECT pulled_at, 'bad_quantity', coalesce(quantity, 0) <= 0 FROM all_lines
    UNION ALL SELECT pulled_at, 'bad_email', is_valid_email IS NOT TRUE FROM customer_records
    UNION ALL SELECT pulled_at, 'no_full_name', first_name IS NULL OR last_name IS NULL FROM customer_records
    UNION ALL SELECT pulled_at, 'no_price', price IS NULL FROM product_records
    UNION ALL SELECT pulled_at, 'no_rating', rating_rate IS NULL FROM product_records
    UNION ALL SELECT pulled_at, 'no_category', category IS NULL FROM product_records
)
SELECT pulled_at, check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM results
GROUP BY ALL
