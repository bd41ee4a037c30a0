WITH records AS (
    SELECT 'customers' AS table_name, load_date, source_file,
        [customer_id::TEXT, name, email, country, signup_date] AS content
    FROM raw_customers
    UNION ALL
    SELECT 'orders', load_date, source_file,
        [order_id, customer_id::TEXT, order_date, product, quantity, price, order_status]
    FROM raw_orders
    UNION ALL
    SELECT 'sales', load_date, source_file, [sale_id, order_id, sale_date, total_amount, discount, tax, final_amount]
    FROM raw_sales
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, content ORDER BY load_date) = 1 AS is_new FROM records
),
days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM records
),
calendar AS (SELECT unnest(['customers', 'orders', 'sales']) AS table_name, load_date FROM days)
SELECT
    table_name, load_date,
    count(DISTINCT source_file) AS file_count,
    count(source_file) AS row_count,
    count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (NOT is_new) AS repeated_rows,
    count(source_file) = 0 AS is_missing
FROM calendar LEFT JOIN marked USING (table_name, load_date)
GROUP BY ALL
