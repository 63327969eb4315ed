WITH rejected AS (
    SELECT record_no, line_no, l.source_file, l.order_date, doc, doc -> 'products' -> (line_no - 1) AS element
    FROM landed_order_lines l JOIN landed_records r USING (record_no)
    WHERE entity = 'orders' AND (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL)
), reread AS (
    SELECT
        *,
        trim(order_date, ' ') AS date_text,
        [
            TRY_CAST(regexp_extract(value, '^ *(-?\d+)(\.0+)? *$', 1) AS BIGINT)
            FOR value IN [doc ->> 'id', doc ->> 'userId', element ->> 'productId', element ->> 'quantity']
        ] AS numbers
    FROM rejected
)
SELECT
    record_no,
    line_no,
    source_file,
    numbers[1] AS order_id,
    numbers[2] AS customer_id,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN TRY_CAST(date_text AS TIMESTAMP)
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(TRY_CAST(date_text AS TIMESTAMPTZ)))
    END AS order_date,
    numbers[3] AS product_id,
    numbers[4] AS quantity
FROM reread
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
