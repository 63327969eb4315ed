-- Revenue is stated in full after each step, and a step is the difference between two statements.
WITH old_lines AS (
    SELECT l.quantity, b.category AS old_category, b.price AS old_price, a.category, a.price
    FROM earlier_lines l
    LEFT JOIN earlier_products b USING (product_id)
    LEFT JOIN newest_products a USING (product_id)
), statements AS (
    SELECT 0 AS step, old_category AS category, quantity * old_price AS amount FROM old_lines
    UNION ALL SELECT 1, category, quantity * old_price FROM old_lines
    UNION ALL SELECT 2, category, quantity * price FROM old_lines
    UNION ALL SELECT 3, category, amount FROM priced_lines
    WHERE order_id IN (SELECT order_id FROM order_records WHERE pulled_at < (SELECT max(pulled_at) FROM order_records))
    UNION ALL SELECT 4, category, amount FROM priced_lines
), totals AS (
    SELECT
        category,
        coalesce(sum(amount) FILTER (step = 0), 0) AS opening,
        coalesce(sum(amount) FILTER (step = 1), 0) AS moved,
        coalesce(sum(amount) FILTER (step = 2), 0) AS priced,
        coalesce(sum(amount) FILTER (step = 3), 0) AS amended,
        coalesce(sum(amount) FILTER (step = 4), 0) AS closing
    FROM statements
    GROUP BY ALL
)
SELECT
    category,
    opening AS opening_revenue,
    moved - opening AS recategorised,
    priced - moved AS repriced,
    amended - priced AS amended_orders,
    closing - amended AS new_orders,
    closing AS closing_revenue
FROM totals
