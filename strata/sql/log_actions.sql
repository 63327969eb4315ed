-- Every commit log line; doc is null for a malformed one.
SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM commit_log
