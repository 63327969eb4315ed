WITH source_lines AS (
    SELECT * FROM all_lines
    WHERE record_no IN (SELECT record_no FROM newest_orders)
        AND pulled_at = (SELECT max(pulled_at) FROM order_records)
), s AS (
    SELECT order_id, line_no, struct_pack(customer_id, order_date, product_id, quantity) AS line FROM source_lines
), t AS (
    SELECT order_id, line_no, struct_pack(customer_id, order_date, product_id, quantity) AS line FROM earlier_lines
)
SELECT
    order_id,
    line_no,
    unnest(coalesce(s.line, t.line)),
    CASE
        WHEN t.line IS NULL THEN 'inserted'
        WHEN s.line IS NULL THEN 'deleted'
        WHEN s.line IS DISTINCT FROM t.line THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM s FULL JOIN t USING (order_id, line_no)
