WITH by_pull AS (
    SELECT product_id, pulled_at, struct_pack(title, category, price) AS tracked
    FROM product_records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, pulled_at)
), starts AS (
    SELECT * FROM by_pull
    QUALIFY lag(tracked) OVER (PARTITION BY product_id ORDER BY pulled_at) IS DISTINCT FROM tracked
)
SELECT
    product_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    tracked.*,
    pulled_at AS valid_from,
    lead(pulled_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY product_id ORDER BY pulled_at)
