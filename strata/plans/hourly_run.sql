WITH lines AS (
    SELECT * FROM response_lines WHERE has_keys
), pairs AS (
    SELECT customer_id, category, quantity, quantity * price AS amount
    FROM lines LEFT JOIN response_products USING (product_id)
), product_rows AS (
    SELECT units, units * price AS amount
    FROM (SELECT product_id, sum(quantity)::BIGINT AS units FROM lines GROUP BY product_id)
    LEFT JOIN response_products USING (product_id)
), tables (table_path, row_count, units, revenue) AS (
    SELECT 'bronze/orders', count(*), sum(quantity), NULL FROM response_lines
    UNION ALL SELECT 'bronze/customers', count(*), NULL, NULL FROM response_records WHERE entity = 'customers'
    UNION ALL SELECT 'bronze/products', count(*), NULL, NULL FROM response_records WHERE entity = 'products'
    UNION ALL SELECT 'silver/orders', count(*), sum(quantity), NULL FROM lines
    UNION ALL SELECT 'silver/customers', count(id), NULL, NULL FROM response_records WHERE entity = 'customers'
    UNION ALL SELECT 'silver/products', count(*), NULL, NULL FROM response_products
    UNION ALL SELECT 'gold/customer_revenue', count(DISTINCT customer_id), sum(quantity), sum(amount) FROM pairs
    UNION ALL SELECT 'gold/popular_products', count(*), sum(units), sum(amount) FROM product_rows
    UNION ALL SELECT 'gold/category_revenue', count(DISTINCT [category]), sum(quantity), sum(amount) FROM pairs
)
SELECT table_path, row_count, units::BIGINT AS units, revenue::DECIMAL(38, 2) AS revenue FROM tables
