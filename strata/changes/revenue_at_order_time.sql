WITH prices AS (
    SELECT product_id, pulled_at, price FROM product_records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, pulled_at)
), valued AS (
    SELECT l.*, p.price AS price_then
    FROM priced_lines l LEFT JOIN prices p USING (product_id)
    WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_no
        ORDER BY CASE WHEN p.pulled_at <= order_date THEN p.pulled_at END DESC NULLS LAST, p.pulled_at
    ) = 1
)
SELECT
    product_id,
    date_trunc('month', order_date)::DATE AS month_start,
    sum(quantity)::BIGINT AS units,
    sum(quantity * price_then) AS revenue_then,
    sum(amount) AS revenue_now
FROM valued
GROUP BY ALL
