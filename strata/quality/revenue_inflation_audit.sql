SELECT
    category,
    (sum(quantity) FILTER (appended))::BIGINT AS appended_units,
    sum(amount) FILTER (appended) AS appended_revenue,
    (sum(quantity) FILTER (NOT appended))::BIGINT AS latest_units,
    sum(amount) FILTER (NOT appended) AS latest_revenue,
    appended_revenue::DOUBLE / nullif(latest_revenue, 0)::DOUBLE AS inflation
FROM (
    SELECT true AS appended, category, quantity, amount FROM paired_lines
    UNION ALL SELECT false, category, quantity, amount FROM priced_lines
)
GROUP BY category
