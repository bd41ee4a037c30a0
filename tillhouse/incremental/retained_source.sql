-- The rows of every drop so far, except those of the withdrawn day's files.
sent_customers AS (SELECT * FROM raw_customers WHERE NOT contains(source_file, '/2024-12-16/')),
sent_orders AS (SELECT * FROM raw_orders WHERE NOT contains(source_file, '/2024-12-16/')),
sent_sales AS (SELECT * FROM raw_sales WHERE NOT contains(source_file, '/2024-12-16/'))
