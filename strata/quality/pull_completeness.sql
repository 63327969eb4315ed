WITH records AS (
    SELECT 'orders' AS entity, pulled_at, id FROM order_snapshots
    UNION ALL SELECT 'customers', pulled_at, id FROM customer_snapshots
    UNION ALL SELECT 'products', pulled_at, id FROM product_snapshots
), pulls AS (
    SELECT
        entity,
        pulled_at,
        count(*) AS records,
        count(*) - count(id) AS records_without_id,
        list_distinct(list(id)) AS ids
    FROM records
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        coalesce(lag(ids) OVER in_time, []) AS previous_ids,
        coalesce(flatten(list(ids) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS known_ids
    FROM pulls
    WINDOW in_time AS (PARTITION BY entity ORDER BY pulled_at)
)
SELECT
    entity,
    make_timestamp(epoch_us(pulled_at)) AS pulled_at,
    records,
    records_without_id,
    len(ids) AS distinct_ids,
    list_unique(ids || known_ids)::BIGINT - list_unique(known_ids)::BIGINT AS new_ids,
    list_unique(ids || previous_ids)::BIGINT - len(previous_ids) - new_ids AS returned_ids,
    list_unique(ids || previous_ids)::BIGINT - len(ids) AS vanished_ids,
    vanished_ids * 10 > len(previous_ids) AS is_suspect
FROM compared
