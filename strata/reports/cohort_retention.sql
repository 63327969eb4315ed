WITH active AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM newest_lines)
    WHERE month IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(*) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
