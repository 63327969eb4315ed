SELECT pulled_at, count(*) AS silver_rows, sum(quantity)::BIGINT AS units, count(*) AS downstream_rows
FROM all_lines
GROUP BY pulled_at
