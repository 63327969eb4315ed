-- The lines of the latest version of each order before the newest pull.
SELECT * FROM all_lines
WHERE record_no IN (
    SELECT record_no FROM order_records
    WHERE pulled_at < (SELECT max(pulled_at) FROM order_records)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pulled_at DESC, record_no DESC) = 1
)
