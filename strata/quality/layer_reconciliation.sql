WITH elements AS (
    SELECT
        'orders' AS entity,
        record_no,
        count(*) AS all_elements,
        count(*) FILTER (order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL) AS with_keys
    FROM landed_order_lines
    GROUP BY record_no
)
SELECT
    entity,
    source_file,
    count(*) AS raw_lines,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND doc IS NULL) AS malformed_lines,
    sum(if(entity = 'orders', coalesce(all_elements, 0), (NOT blank)::BIGINT))::BIGINT AS bronze_rows,
    sum(if(entity = 'orders', coalesce(with_keys, 0), (id IS NOT NULL)::BIGINT))::BIGINT AS silver_rows
FROM landed_records LEFT JOIN elements USING (entity, record_no)
GROUP BY ALL
