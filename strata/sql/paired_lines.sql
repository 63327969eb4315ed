-- Every copy of a line with every copy of its product.
SELECT l.*, p.category, l.quantity * p.price AS amount
FROM all_lines l LEFT JOIN product_records p USING (product_id)
