SELECT
    l.source_file,
    order_id,
    customer_id,
    CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN TRY_CAST(trim(order_date, ' ') AS TIMESTAMP)
    WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(TRY_CAST(trim(order_date, ' ') AS TIMESTAMPTZ)))
    END AS order_date,
    product_id,
    quantity,
    doc ->> 'coupon' AS coupon,
    doc ->> '$.shipping.mode' AS shipping_mode,
    CASE WHEN json_type(doc, '$.shipping.fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.shipping.fee')::DOUBLE
    END AS shipping_fee
FROM landed_order_lines l JOIN landed_records r ON r.entity = 'orders' AND r.record_no = l.record_no
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
