-- The records of the daily run's drops.
sent_records AS (
    SELECT * REPLACE (
        if(regexp_full_match(customer_id, ' *-?\d+ *'), try_cast(customer_id AS BIGINT), NULL) AS customer_id
    )
    FROM drop_records WHERE load_date = DATE '2024-12-31'
),
sent_customers AS (SELECT * FROM sent_records WHERE table_name = 'customers'),
sent_orders AS (SELECT * FROM sent_records WHERE table_name = 'orders'),
sent_sales AS (SELECT * FROM sent_records WHERE table_name = 'sales')
