WITH declared AS (
    SELECT entity, prefix, unnest(names) AS name, kind
    FROM (VALUES
        ('orders', '', ['id', 'userId'], 'integer'),
        ('orders', '', ['date'], 'text'),
        ('orders', '', ['products'], 'ARRAY'),
        ('orders', 'products.', ['productId', 'quantity'], 'integer'),
        ('customers', '', ['id'], 'integer'),
        ('customers', '', ['email', 'username', 'phone'], 'text'),
        ('customers', '', ['name', 'address'], 'OBJECT'),
        ('customers', 'name.', ['firstname', 'lastname'], 'text'),
        ('customers', 'address.', ['city', 'street', 'zipcode'], 'text'),
        ('customers', 'address.', ['number'], 'integer'),
        ('customers', 'address.', ['geolocation'], 'OBJECT'),
        ('customers', 'address.geolocation.', ['lat', 'long'], 'text'),
        ('products', '', ['id'], 'integer'),
        ('products', '', ['title', 'description', 'category', 'image'], 'text'),
        ('products', '', ['price'], 'number'),
        ('products', '', ['rating'], 'OBJECT'),
        ('products', 'rating.', ['rate'], 'number'),
        ('products', 'rating.', ['count'], 'integer')
    ) fields (entity, prefix, names, kind)
), objects AS (
    SELECT * FROM (
        SELECT entity, source_file, record_no, prefix, json_extract(doc, rtrim('$.' || prefix, '.')) AS object
        FROM landed_records JOIN (SELECT DISTINCT entity, prefix FROM declared) USING (entity)
        WHERE prefix <> 'products.'
        UNION ALL
        SELECT entity, source_file, record_no, 'products.', unnest(json_extract(doc, '$.products[*]'))
        FROM landed_records WHERE entity = 'orders'
    )
    WHERE json_type(object) = 'OBJECT'
), findings AS (
    SELECT entity, source_file, record_no, prefix || name AS field_path, 'undeclared' AS issue
    FROM (SELECT *, unnest(json_keys(object)) AS name FROM objects) ANTI JOIN declared USING (entity, prefix, name)
    UNION ALL
    SELECT entity, source_file, record_no, prefix || name, CASE
        WHEN found IS NULL THEN 'absent'
        WHEN found = 'NULL' THEN 'null'
        WHEN kind IN ('text', found) THEN NULL
        WHEN kind = 'number' AND found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
        WHEN kind = 'integer' AND found LIKE '%BIGINT' AND TRY_CAST(object ->> name AS BIGINT) IS NOT NULL THEN NULL
        ELSE 'wrong_type'
    END
    FROM (SELECT *, json_type(object, name) AS found FROM objects JOIN declared USING (entity, prefix))
)
SELECT entity, source_file, field_path, issue, count(DISTINCT record_no) AS records
FROM findings
WHERE issue IS NOT NULL
GROUP BY ALL
