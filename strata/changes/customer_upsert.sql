WITH sides AS (
    SELECT
        pulled_at = (SELECT make_timestamp(epoch_us(max(pulled_at))) FROM customer_snapshots) AS is_source,
        customer_id,
        struct_pack(username, email, phone, first_name, last_name, city, street, street_number, zipcode) AS details
    FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY is_source, customer_id ORDER BY pulled_at DESC, record_no DESC) = 1
)
SELECT
    customer_id,
    unnest(coalesce(s.details, t.details)),
    CASE
        WHEN t.details IS NULL THEN 'inserted'
        WHEN s.details IS NULL THEN 'kept'
        WHEN s.details IS DISTINCT FROM t.details THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (SELECT * FROM sides WHERE is_source) s FULL JOIN (SELECT * FROM sides WHERE NOT is_source) t USING (customer_id)
