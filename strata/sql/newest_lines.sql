-- The lines of the latest version of each order.
SELECT * FROM all_lines WHERE record_no IN (SELECT record_no FROM newest_orders)
