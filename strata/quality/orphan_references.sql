SELECT
    entity,
    missing_id,
    count(*) AS line_count,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS units
FROM (
    SELECT 'customers' AS entity, customer_id AS missing_id, *
    FROM newest_lines ANTI JOIN customer_records USING (customer_id)
    UNION ALL SELECT 'products', product_id, * FROM newest_lines ANTI JOIN product_records USING (product_id)
)
GROUP BY ALL
