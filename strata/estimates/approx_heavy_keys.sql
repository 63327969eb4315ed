SELECT entity, key_id, count(*) AS approx_lines, (SELECT count(*) FROM all_lines) AS total_lines
FROM (SELECT unnest(['customers', 'products']) AS entity, unnest([customer_id, product_id]) AS key_id FROM all_lines)
GROUP BY entity, key_id
HAVING count(*) * 200 >= (SELECT count(*) FROM all_lines)
