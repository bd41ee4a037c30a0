-- The rows of every drop so far.
sent_customers AS (SELECT * FROM raw_customers),
sent_orders AS (SELECT * FROM raw_orders),
sent_sales AS (SELECT * FROM raw_sales)
