-- Every order snapshot row, with its date as a UTC time and the sum of its quantities.
SELECT
    record_no,
    make_timestamp(epoch_us(pulled_at)) AS pulled_at,
    id AS order_id,
    user_id AS customer_id,
    order_date AS date_text,
    CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN TRY_CAST(trim(order_date, ' ') AS TIMESTAMP)
    WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(TRY_CAST(trim(order_date, ' ') AS TIMESTAMPTZ)))
    END AS order_date,
    products,
    list_sum([line.quantity FOR line IN products])::BIGINT AS units
FROM order_snapshots
