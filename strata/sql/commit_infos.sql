-- The first commitInfo of each commit that has one.
SELECT
    lake,
    table_path,
    commit_version,
    epoch_ms(TRY_CAST(doc ->> '$.commitInfo.timestamp' AS BIGINT)) AS committed_at,
    doc ->> '$.commitInfo.operation' AS operation,
    doc ->> '$.commitInfo.operationParameters.queryId' AS query_id,
    TRY_CAST(doc ->> '$.commitInfo.operationParameters.epochId' AS BIGINT) AS epoch_id,
    TRY_CAST(doc ->> '$.commitInfo.operationMetrics.numOutputRows' AS BIGINT) AS output_rows,
    TRY_CAST(doc ->> '$.commitInfo.operationMetrics.numOutputBytes' AS BIGINT) AS output_bytes
FROM log_actions
WHERE json_type(doc, 'commitInfo') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY lake, table_path, commit_version ORDER BY line_no) = 1
