WITH claims AS (
    SELECT
        lake,
        table_path,
        commit_version,
        doc ->> '$.txn.appId' AS app_id,
        max(TRY_CAST(doc ->> '$.txn.version' AS BIGINT)) AS epoch
    FROM log_actions
    WHERE app_id IS NOT NULL
    GROUP BY ALL
), streams AS (
    SELECT
        lake,
        table_path,
        app_id AS query_id,
        min(commit_version) AS first_version,
        max(commit_version) AS last_version,
        count(*) AS commits,
        max(epoch) AS last_epoch,
        sum(output_rows)::BIGINT AS rows_written,
        first(output_rows ORDER BY commit_version) AS first_commit_rows
    FROM claims LEFT JOIN commit_infos USING (lake, table_path, commit_version)
    GROUP BY lake, table_path, app_id
)
SELECT *, first_version > min(first_version) OVER (PARTITION BY lake, table_path) AS is_replay FROM streams
