SELECT
    lake,
    table_path,
    count(*) FILTER (is_live) AS live_files,
    coalesce(sum(size) FILTER (is_live), 0)::BIGINT AS live_bytes,
    coalesce(sum(records) FILTER (is_live), 0)::BIGINT AS live_rows,
    count(*) FILTER (is_live AND records IS NULL) AS files_without_stats,
    count(*) FILTER (NOT is_live) AS removed_files,
    coalesce(sum(size) FILTER (NOT is_live), 0)::BIGINT AS removed_bytes
FROM (SELECT DISTINCT lake, table_path FROM commit_log)
LEFT JOIN (SELECT *, TRY_CAST(stats ->> 'numRecords' AS BIGINT) AS records FROM file_states) USING (lake, table_path)
GROUP BY ALL
