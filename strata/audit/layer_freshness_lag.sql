WITH to_silver AS (
    SELECT b.lake, b.commit_version, b.committed_at AS bronze_at, min(s.committed_at) AS silver_at
    FROM commit_infos b
    LEFT JOIN commit_infos s
        ON s.lake = b.lake AND s.table_path = 'silver/orders' AND s.committed_at >= b.committed_at
    WHERE b.table_path = 'bronze/orders' AND b.committed_at IS NOT NULL
    GROUP BY ALL
), to_gold AS (
    SELECT s.*, min(g.committed_at) AS gold_at
    FROM to_silver s
    LEFT JOIN commit_infos g
        ON g.lake = s.lake AND g.table_path = 'gold/customer_revenue' AND g.committed_at >= s.silver_at
    GROUP BY ALL
)
SELECT *, epoch_ms(gold_at) - epoch_ms(bronze_at) AS lag_ms FROM to_gold
