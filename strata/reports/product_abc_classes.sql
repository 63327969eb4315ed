WITH ranks AS (
    SELECT
        *,
        row_number() OVER best_first AS rank_no,
        sum(total_revenue) OVER best_first AS so_far,
        sum(total_revenue) OVER () AS overall
    FROM (SELECT product_id, sum(amount) AS total_revenue FROM priced_lines GROUP BY ALL HAVING total_revenue > 0)
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT
    product_id,
    total_revenue,
    rank_no,
    so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - total_revenue) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - total_revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranks
