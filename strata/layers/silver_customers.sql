-- Without ingested_at, which is the time of the load.
SELECT * EXCLUDE (record_no, pulled_at) FROM customer_records
