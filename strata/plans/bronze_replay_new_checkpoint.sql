SELECT
    source_file,
    count(*) AS line_rows,
    sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS distinct_orders,
    count(DISTINCT load_no)::INTEGER AS loads
FROM (
    SELECT *, 1 AS load_no FROM landed_order_lines WHERE source_file = (SELECT min(source_file) FROM landed_orders)
    UNION ALL SELECT *, 2 FROM landed_order_lines
)
GROUP BY source_file
