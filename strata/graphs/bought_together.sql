WITH pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING pair_orders >= 3
), singles AS (
    SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY ALL
)
SELECT
    pairs.*,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    pair_orders / orders_a AS confidence,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
