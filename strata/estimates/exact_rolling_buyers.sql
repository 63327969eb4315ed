-- The true counts behind approx_rolling_buyers.
SELECT
    sales_day,
    count(DISTINCT order_id) FILTER (day = sales_day) AS total_orders,
    count(DISTINCT customer_id) FILTER (day = sales_day) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (day > sales_day - 7) AS buyers_7d,
    count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT DISTINCT order_date::DATE AS sales_day FROM newest_lines)
JOIN (SELECT DISTINCT order_id, customer_id, order_date::DATE AS day FROM newest_lines)
    ON day BETWEEN sales_day - 29 AND sales_day
GROUP BY sales_day
