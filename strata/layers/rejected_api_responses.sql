SELECT
    response_no,
    entity,
    entity || strftime(make_timestamp(epoch_us(pulled_at)), '_%Y%m%d_%H%M%S.json') AS source_file,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN regexp_matches(body, '^\s*\[') THEN 'broken_array'
        ELSE 'not_an_array'
    END AS reason,
    length(body) AS body_length
FROM api_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE true END
