-- One row per element of each order in the responses; is_newest marks the latest version of its order.
SELECT
    is_newest,
    id AS order_id,
    CASE WHEN json_type(doc, 'userId') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'userId' AS BIGINT) END AS customer_id,
    CASE WHEN json_type(e, 'productId') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'productId' AS BIGINT) END AS product_id,
    CASE WHEN json_type(e, 'quantity') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'quantity' AS BIGINT) END AS quantity,
    order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AS has_keys
FROM (
    SELECT *, unnest(json_extract(doc, '$.products[*]')) AS e
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY (pulled_at, response_no, place) DESC) = 1 AS is_newest
        FROM response_records WHERE entity = 'orders'
    )
)
