WITH members AS (
    SELECT *, (SELECT count(DISTINCT order_id) FROM basket_members) AS all_baskets FROM basket_members
), twos AS (
    SELECT b.*, [a.product_id, b.product_id] AS items, count(*) OVER (PARTITION BY items) AS baskets
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY baskets >= 5
), threes AS (
    SELECT b.*, a.items || [b.product_id] AS items, count(*) OVER grown AS baskets
    FROM twos a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    WINDOW grown AS (PARTITION BY a.items, b.product_id)
    QUALIFY count(*) OVER grown >= 5
), fours AS (
    SELECT b.*, a.items || [b.product_id] AS items, count(*) OVER (PARTITION BY a.items, b.product_id) AS baskets
    FROM threes a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
)
SELECT DISTINCT
    array_to_string(items, ',') AS product_ids,
    len(items)::INTEGER AS set_size,
    baskets,
    baskets / all_baskets AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
WHERE baskets >= 5 AND baskets * 2000 >= all_baskets
