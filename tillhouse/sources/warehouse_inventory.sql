SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL
SELECT 'bronze', 'orders', count(*) FROM raw_orders
UNION ALL
SELECT 'bronze', 'sales', count(*) FROM raw_sales
