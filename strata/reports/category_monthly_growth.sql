WITH monthly AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS total_revenue
    FROM priced_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    p.total_revenue AS previous_revenue,
    CASE WHEN p.total_revenue > 0 THEN m.total_revenue::DOUBLE / p.total_revenue::DOUBLE END AS growth_factor,
    sum(m.total_revenue) OVER (PARTITION BY m.category, year(m.month_start) ORDER BY m.month_start) AS ytd_revenue
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category AND p.month_start + INTERVAL 1 MONTH = m.month_start
