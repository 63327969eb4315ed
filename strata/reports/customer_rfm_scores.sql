WITH buyers AS (
    SELECT
        customer_id,
        ((SELECT max(pulled_at)::DATE FROM order_records) - max(order_date)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(amount), 0) AS spend
    FROM priced_lines
    WHERE order_date < (SELECT max(pulled_at)::DATE FROM order_records)
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
