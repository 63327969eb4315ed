WITH active AS (
    SELECT lake, date_trunc('hour', committed_at) AS hour_start, bool_or(table_path LIKE 'gold/%') AS published
    FROM commit_infos
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
), schedule AS (
    SELECT lake, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM active
    GROUP BY lake
), missed AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY lake ORDER BY hour_start)) AS outage
    FROM schedule LEFT JOIN active USING (lake, hour_start)
    WHERE published IS NOT true
)
SELECT
    lake,
    min(hour_start) AS outage_start,
    max(hour_start) + INTERVAL 1 HOUR AS outage_end,
    count(*) AS missed_runs,
    count(published) AS failed_runs
FROM missed
GROUP BY lake, outage
