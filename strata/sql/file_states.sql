-- Each logged data file as its last action left it; stats is null unless it is readable JSON.
SELECT
    lake,
    table_path,
    is_live,
    TRY_CAST(action ->> 'size' AS BIGINT) AS size,
    CASE WHEN json_valid(action ->> 'stats') THEN (action ->> 'stats')::JSON END AS stats
FROM (
    SELECT *, true AS is_live, doc -> 'add' AS action FROM log_actions
    UNION ALL SELECT *, false, doc -> 'remove' FROM log_actions
)
WHERE (action ->> 'path') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lake, table_path, action ->> 'path' ORDER BY commit_version DESC, line_no DESC
) = 1
