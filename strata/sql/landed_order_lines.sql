-- One row per element of each landed order, wrong-typed fields as null.
SELECT
    record_no,
    source_file,
    line_no::INTEGER AS line_no,
    id AS order_id,
    CASE WHEN json_type(doc, 'userId') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'userId' AS BIGINT) END AS customer_id,
    doc ->> 'date' AS order_date,
    CASE WHEN json_type(e, 'productId') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'productId' AS BIGINT) END AS product_id,
    CASE WHEN json_type(e, 'quantity') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'quantity' AS BIGINT) END AS quantity
FROM (
    SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS line_no
    FROM (SELECT *, json_extract(doc, '$.products[*]') AS elements FROM landed_records WHERE entity = 'orders')
)
