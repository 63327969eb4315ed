-- Each month's order values in rising order, from which approx_order_value_quantiles picks.
SELECT month_start, list(value ORDER BY value) AS order_values
FROM (
    SELECT order_id, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS value
    FROM priced_lines
    GROUP BY ALL
)
WHERE month_start IS NOT NULL AND value IS NOT NULL
GROUP BY month_start
