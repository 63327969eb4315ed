SELECT
    source_file,
    try_strptime(regexp_extract(source_file, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AS snapshot_at,
    line_no,
    order_id,
    customer_id,
    product_id,
    quantity
FROM landed_order_lines
