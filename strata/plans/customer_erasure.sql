WITH lines AS (
    SELECT source_file, id, blank, source_file = max(source_file) OVER () AS is_last
    FROM landed_records WHERE entity = 'customers'
), fates AS (
    SELECT *, unnest(['landed', 'bronze', 'silver']) AS layer,
        id IS NULL OR id IN (SELECT id FROM lines WHERE is_last) AS stays
    FROM lines
), stored AS (
    SELECT *, NOT blank AND (layer <> 'silver' OR id IS NOT NULL) AS is_stored FROM fates
)
SELECT
    layer,
    source_file,
    count(*) FILTER (is_stored AND NOT is_last) AS rows_before,
    count(*) FILTER (is_stored AND stays) AS rows_after,
    count(DISTINCT id) FILTER (is_stored AND stays) AS customers_after
FROM stored
GROUP BY layer, source_file
