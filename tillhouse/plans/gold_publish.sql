WITH customers AS (
    SELECT customer_id, customer_name, sum(price) AS revenue, count(order_id) AS orders FROM fact GROUP BY ALL
),
gold AS (
    SELECT 'customer_ltv' AS table_name, revenue, orders FROM customers
    UNION ALL
    SELECT 'product_performance', sum(price), count(order_id) FROM fact GROUP BY product
    UNION ALL
    SELECT 'daily_sales_summary', sum(price), count(order_id) FROM fact GROUP BY order_date
    UNION ALL
    (SELECT 'high_value_customers', revenue, orders FROM customers
     ORDER BY revenue DESC, customer_id, customer_name LIMIT 20)
),
names AS (
    SELECT unnest(['customer_ltv', 'product_performance', 'daily_sales_summary', 'high_value_customers']) AS table_name
)
SELECT
    table_name, count(orders) AS row_count, sum(revenue)::DOUBLE AS revenue,
    coalesce(sum(orders), 0)::BIGINT AS order_count
FROM names LEFT JOIN gold USING (table_name)
GROUP BY ALL
