SELECT
    month_start,
    category,
    row_number() OVER (PARTITION BY month_start, category ORDER BY total_revenue DESC, product_id)::INTEGER AS rank_no,
    product_id,
    units,
    total_revenue
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        category,
        product_id,
        sum(quantity)::BIGINT AS units,
        sum(amount) AS total_revenue
    FROM priced_lines
    GROUP BY ALL
)
WHERE month_start IS NOT NULL AND total_revenue IS NOT NULL
QUALIFY rank_no <= 5
