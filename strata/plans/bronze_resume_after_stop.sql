SELECT run_no::INTEGER AS run_no, source_file, count(*) AS line_rows, sum(quantity)::BIGINT AS units
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM landed_order_lines)
WHERE run_no = 3 OR source_file < (SELECT max(source_file) FROM landed_orders)
GROUP BY ALL
