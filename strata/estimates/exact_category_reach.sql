-- The true counts behind approx_category_reach.
SELECT
    category,
    period,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM all_lines WHERE order_date IS NOT NULL)
LEFT JOIN newest_products USING (product_id)
GROUP BY ALL
