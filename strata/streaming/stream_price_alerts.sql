WITH prices AS (
    SELECT product_id, pulled_at, price FROM product_records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, pulled_at)
), steps AS (
    SELECT
        product_id,
        pulled_at,
        lag(pulled_at) OVER in_time AS previous_pulled_at,
        lag(price) OVER in_time AS old_price,
        price AS new_price
    FROM prices
    WHERE price > 0
    WINDOW in_time AS (PARTITION BY product_id ORDER BY pulled_at)
)
SELECT *, if(new_price > old_price, 'up', 'down') AS direction FROM steps
WHERE abs(new_price - old_price) * 5 >= old_price
