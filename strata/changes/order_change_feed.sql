WITH listed AS (
    SELECT order_id, pulled_at, units, to_json(struct_pack(customer_id, date_text, products))::VARCHAR AS content
    FROM order_records
    WHERE order_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY order_id, pulled_at)
), listed_before AS (
    SELECT order_id, p.pulled_at, units, content FROM listed l JOIN order_pulls p ON l.pulled_at = p.previous_pull
)
SELECT
    order_id,
    pulled_at,
    CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    b.units AS units_before,
    a.units AS units_after
FROM listed a FULL JOIN listed_before b USING (order_id, pulled_at)
WHERE a.content IS DISTINCT FROM b.content
