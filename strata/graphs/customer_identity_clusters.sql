WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact
    FROM newest_customers WHERE trim(email, ' ') LIKE '%_@_%'
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM newest_customers WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM newest_customers
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN contacts a ON a.customer_id = reached JOIN contacts b USING (contact)
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
