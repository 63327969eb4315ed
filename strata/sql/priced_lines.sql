-- The latest lines at the latest prices.
SELECT l.*, p.category, p.price, l.quantity * p.price AS amount
FROM newest_lines l LEFT JOIN newest_products p USING (product_id)
