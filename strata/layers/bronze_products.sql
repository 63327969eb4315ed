SELECT
    id AS product_id,
    doc ->> 'title' AS title,
    CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'price')::DOUBLE END AS price,
    doc ->> 'description' AS description,
    doc ->> 'category' AS category,
    doc ->> 'image' AS image,
    CASE WHEN json_type(doc, '$.rating.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.rating.rate')::DOUBLE
    END AS rating_rate,
    CASE WHEN json_type(doc, '$.rating.count') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.rating.count' AS BIGINT)
    END AS rating_count
FROM landed_records
WHERE entity = 'products' AND NOT blank
