-- Every product with an id in the responses; is_newest marks its latest version.
SELECT
    id AS product_id,
    row_number() OVER (PARTITION BY id ORDER BY (pulled_at, response_no, place) DESC) = 1 AS is_newest,
    CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(TRY_CAST(doc ->> 'price' AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
    END AS price,
    lower(doc ->> 'category') AS category
FROM response_records
WHERE entity = 'products' AND id IS NOT NULL
