-- Every landed line. doc is null unless the line is one JSON object, and id unless that has an integer id.
SELECT
    *,
    regexp_full_match(raw_line, '\s*') AS blank,
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line::JSON END AS doc,
    CASE WHEN json_type(doc, 'id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END AS id
FROM (
    SELECT 'orders' AS entity, * FROM landed_orders
    UNION ALL SELECT 'customers', * FROM landed_customers
    UNION ALL SELECT 'products', * FROM landed_products
)
