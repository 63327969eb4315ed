WITH favourites AS (
    SELECT customer_id, category FROM priced_lines
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT
    customer_id,
    full_name,
    city,
    is_valid_email,
    count(DISTINCT order_id) AS total_orders,
    sum(amount) AS total_revenue,
    min(order_date) AS first_order_at,
    max(order_date) AS last_order_at,
    favourites.category AS top_category
FROM newest_customers LEFT JOIN priced_lines USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
