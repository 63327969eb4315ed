SELECT
    id AS customer_id,
    doc ->> 'username' AS username,
    doc ->> 'email' AS email,
    doc ->> 'phone' AS phone,
    doc ->> '$.name.firstname' AS first_name,
    doc ->> '$.name.lastname' AS last_name,
    doc ->> '$.address.city' AS city,
    doc ->> '$.address.street' AS street,
    CASE WHEN json_type(doc, '$.address.number') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.address.number' AS BIGINT)
    END AS street_number,
    doc ->> '$.address.zipcode' AS zipcode
FROM landed_records
WHERE entity = 'customers' AND NOT blank
