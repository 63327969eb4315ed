-- One row per element of each response body that is a JSON array.
SELECT *, CASE WHEN json_type(doc, 'id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'id' AS BIGINT) END AS id
FROM (
    SELECT entity, pulled_at, response_no, unnest(elements) AS doc, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements FROM api_responses)
)
