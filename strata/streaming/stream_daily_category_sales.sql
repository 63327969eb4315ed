SELECT
    order_date::DATE AS sales_day,
    category,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units,
    sum(quantity * price) AS total_revenue
FROM all_lines l LEFT JOIN newest_products USING (product_id)
WHERE l.record_no IN (SELECT record_no FROM first_orders) AND order_date IS NOT NULL
GROUP BY ALL
