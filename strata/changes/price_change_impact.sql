WITH prices AS (
    SELECT product_id, pulled_at, price FROM product_records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, pulled_at)
), moves AS (
    SELECT
        product_id,
        pulled_at,
        lag(pulled_at) OVER in_time AS previous_pulled_at,
        lag(price) OVER in_time AS old_price,
        price AS new_price
    FROM prices
    WHERE price > 0
    WINDOW in_time AS (PARTITION BY product_id ORDER BY pulled_at)
), clock AS (
    SELECT max(pulled_at)::DATE AS today FROM order_records
), sales AS (
    SELECT product_id, order_date::DATE AS sales_day, sum(quantity) AS units
    FROM newest_lines WHERE quantity > 0 AND sales_day < (SELECT today FROM clock) GROUP BY ALL
), responses AS (
    SELECT
        m.*,
        CASE WHEN new_price > old_price THEN 'up' ELSE 'down' END AS direction,
        least(28, greatest(0, (SELECT today FROM clock) - pulled_at::DATE + 28)) AS days_before,
        least(28, greatest(0, (SELECT today FROM clock) - pulled_at::DATE)) AS days_after,
        sum(if(s.product_id = m.product_id AND sales_day < pulled_at::DATE, units, 0))::BIGINT AS units_before,
        sum(if(s.product_id = m.product_id AND sales_day >= pulled_at::DATE, units, 0))::BIGINT AS units_after,
        units_before / sum(units) FILTER (sales_day < pulled_at::DATE) AS share_before,
        units_after / sum(units) FILTER (sales_day >= pulled_at::DATE) AS share_after
    FROM moves m
    LEFT JOIN sales s ON sales_day BETWEEN pulled_at::DATE - 28 AND pulled_at::DATE + 27
    WHERE abs(new_price - old_price) * 20 >= old_price
    GROUP BY m.product_id, pulled_at, previous_pulled_at, old_price, new_price
)
SELECT
    * EXCLUDE (share_before, share_after) REPLACE (
        if(days_before > 0, units_before, NULL) AS units_before, if(days_after > 0, units_after, NULL) AS units_after
    ),
    share_after / nullif(share_before, 0) AS share_factor,
    ln(nullif(share_factor, 0)) / ln(new_price::DOUBLE / old_price::DOUBLE) AS elasticity
FROM responses
