SELECT
    pulled_at,
    category,
    count(*) AS pair_count,
    count(*) FILTER (p.record_no IS NULL) AS unmatched_lines,
    sum(quantity)::BIGINT AS units,
    sum(quantity * price) AS total_revenue
FROM all_lines LEFT JOIN product_records p USING (product_id, pulled_at)
GROUP BY ALL
