SELECT product_id, title, category, price, rating_rate, first_seen_at, last_seen_at, copies
FROM newest_products
JOIN (
    SELECT product_id, min(pulled_at) AS first_seen_at, max(pulled_at) AS last_seen_at, count(*) AS copies
    FROM product_records
    GROUP BY product_id
) USING (product_id)
