SELECT
    order_date::DATE AS sales_day,
    (sum(quantity) FILTER (is_old))::BIGINT AS old_units,
    sum(quantity * price) FILTER (is_old) AS old_revenue,
    (sum(quantity) FILTER (NOT is_old))::BIGINT AS new_units,
    sum(quantity * price) FILTER (NOT is_old) AS new_revenue,
    old_units IS DISTINCT FROM new_units OR old_revenue IS DISTINCT FROM new_revenue AS restated
FROM (SELECT *, true AS is_old FROM earlier_lines UNION ALL SELECT *, false FROM newest_lines)
LEFT JOIN newest_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY sales_day
