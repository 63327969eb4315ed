WITH named AS (
    SELECT *, unnest(json_keys(stats, 'nullCount')) AS column_name FROM file_states WHERE is_live
), logged AS (
    SELECT
        *,
        json_extract_string(stats, '/nullCount/' || column_name) AS nulls,
        json_extract(stats, '/minValues/' || column_name) AS low,
        json_extract(stats, '/maxValues/' || column_name) AS high
    FROM named
)
SELECT
    lake,
    table_path,
    column_name,
    count(*) AS files,
    sum(TRY_CAST(nulls AS BIGINT))::BIGINT AS null_count,
    min(CASE WHEN json_type(low) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN low::DOUBLE END) AS min_value,
    max(CASE WHEN json_type(high) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN high::DOUBLE END) AS max_value
FROM logged
GROUP BY ALL
