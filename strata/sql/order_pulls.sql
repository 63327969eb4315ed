-- Each pull of orders with the one before it.
SELECT pulled_at, lag(pulled_at) OVER (ORDER BY pulled_at) AS previous_pull
FROM (SELECT DISTINCT pulled_at FROM order_records)
