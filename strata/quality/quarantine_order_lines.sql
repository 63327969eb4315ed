SELECT
    record_no,
    coalesce(l.line_no, 0) AS line_no,
    r.source_file,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN l.line_no IS NULL THEN 'no_lines' ELSE concat_ws(
        ',',
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
        CASE WHEN product_id IS NULL THEN 'missing_product_id' END
    ) END AS reasons,
    raw_line
FROM landed_records r LEFT JOIN landed_order_lines l USING (record_no)
WHERE entity = 'orders' AND NOT blank AND reasons <> ''
