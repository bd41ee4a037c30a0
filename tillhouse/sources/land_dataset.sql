SELECT 'customers' AS table_name, DATE '2024-12-31' AS load_date, count(customer_id) AS row_count FROM raw_customers
UNION ALL
SELECT 'orders', DATE '2024-12-31', count(*) FROM raw_orders
UNION ALL
SELECT 'sales', DATE '2024-12-31', count(*) FROM raw_sales
