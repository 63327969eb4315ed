SELECT
    pulled_at,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM (
    SELECT
        pulled_at,
        unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'order_date']) AS column_name,
        unnest([order_id, customer_id, product_id, quantity, floor(epoch_us(order_date) * 0.001)::BIGINT]) AS value
    FROM all_lines
)
GROUP BY ALL
