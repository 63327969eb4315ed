SELECT lake, table_path, commit_version, info.* EXCLUDE (lake, table_path, commit_version), files_added, files_removed
FROM (
    SELECT
        lake,
        table_path,
        commit_version,
        count(*) FILTER (json_type(doc, 'add') = 'OBJECT') AS files_added,
        count(*) FILTER (json_type(doc, 'remove') = 'OBJECT') AS files_removed
    FROM log_actions
    GROUP BY ALL
)
LEFT JOIN commit_infos info USING (lake, table_path, commit_version)
