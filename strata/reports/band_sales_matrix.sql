SELECT
    coalesce(price_band, 'All') AS price_category,
    coalesce(rating_band, 'All') AS rating_category,
    count(DISTINCT product_id) AS products_sold,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS units,
    sum(quantity * price) AS total_revenue
FROM (
    SELECT *, coalesce(price_category, 'Unknown') AS price_band, coalesce(rating_category, 'Unknown') AS rating_band
    FROM newest_lines LEFT JOIN newest_products USING (product_id)
)
GROUP BY CUBE (price_band, rating_band)
HAVING count(*) > 0
