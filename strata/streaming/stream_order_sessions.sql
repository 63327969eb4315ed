WITH pauses AS (
    SELECT *, order_date > lag(order_date) OVER in_time + INTERVAL 30 MINUTE AS after_pause
    FROM first_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_date) AS session_no
    FROM pauses
)
SELECT
    customer_id,
    min(order_date) AS first_order_at,
    max(order_date) AS last_order_at,
    count(*) AS total_orders,
    sum(units)::BIGINT AS units
FROM numbered
GROUP BY customer_id, session_no
