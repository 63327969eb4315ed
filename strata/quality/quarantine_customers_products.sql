SELECT
    entity,
    record_no,
    source_file,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN coalesce(json_type(doc, 'id'), 'NULL') = 'NULL' THEN 'missing_id'
        ELSE 'wrong_type_id'
    END AS reason
FROM landed_records
WHERE entity <> 'orders' AND NOT blank AND id IS NULL
