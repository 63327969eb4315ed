WITH daily AS (
    SELECT category, order_date::DATE AS sales_day, count(*) AS line_count FROM priced_lines GROUP BY ALL
), days AS (
    SELECT DISTINCT category, sales_day + 7 * weeks::INTEGER AS sales_day FROM daily, range(1, 8) AS ahead(weeks)
), histories AS (
    SELECT d.category, d.sales_day, list(coalesce(line_count, 0) ORDER BY weeks) AS counts
    FROM (SELECT *, unnest(range(8))::INTEGER AS weeks FROM days) d
    LEFT JOIN daily s ON s.category IS NOT DISTINCT FROM d.category AND s.sales_day = d.sales_day - 7 * weeks
    WHERE d.sales_day < (SELECT max(pulled_at)::DATE FROM order_records)
    GROUP BY ALL
)
SELECT
    category,
    sales_day,
    counts[1] AS line_count,
    usual_lines,
    (line_count - usual_lines)
        / greatest(1.4826 * list_median([abs(n - usual_lines) FOR n IN counts[2:]]), sqrt(usual_lines)) AS score,
    abs(score) >= 4 AS is_anomaly
FROM (SELECT *, list_median(counts[2:])::BIGINT AS usual_lines FROM histories)
WHERE usual_lines > 0
