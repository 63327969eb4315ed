WITH last_listings AS (
    SELECT 'orders' AS entity, id, max(pulled_at) AS last_pull FROM order_snapshots GROUP BY ALL
    UNION ALL SELECT 'customers', id, max(pulled_at) FROM customer_snapshots GROUP BY ALL
    UNION ALL SELECT 'products', id, max(pulled_at) FROM product_snapshots GROUP BY ALL
)
SELECT entity, make_timestamp(epoch_us(last_pull)) AS pulled_at, count(*) AS records
FROM last_listings
WHERE id IS NOT NULL
GROUP BY ALL
