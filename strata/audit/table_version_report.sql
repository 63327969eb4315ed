WITH expected AS (
    SELECT lake, unnest([
        'bronze/orders', 'bronze/customers', 'bronze/products',
        'silver/orders', 'silver/customers', 'silver/products',
        'gold/customer_revenue', 'gold/popular_products', 'gold/category_revenue'
    ]) AS table_path
    FROM (SELECT DISTINCT lake FROM commit_log)
), newest AS (
    SELECT lake, table_path, max(commit_version) AS commit_version FROM commit_log GROUP BY ALL
)
SELECT
    lake,
    table_path,
    CASE WHEN commit_version IS NULL THEN 'missing' ELSE 'ok' END AS status,
    commit_version AS latest_version,
    committed_at,
    operation
FROM expected
LEFT JOIN newest USING (lake, table_path)
LEFT JOIN commit_infos USING (lake, table_path, commit_version)
