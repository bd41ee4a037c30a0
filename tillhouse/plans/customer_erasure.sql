WITH dormant_ids AS (
    SELECT customer_id FROM typed_customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM typed_customers WHERE load_date >= DATE '2024-07-01'
    EXCEPT SELECT customer_id FROM typed_orders WHERE load_date >= DATE '2024-07-01'
),
erased AS (
    SELECT c.customer_id, if(d.customer_id IS NULL, customer_name, NULL) AS name, if(d.customer_id IS NULL, email, NULL) AS email
    FROM typed_customers c LEFT JOIN dormant_ids d USING (customer_id)
),
orders AS (SELECT order_id, price, customer_id, name, email FROM typed_orders LEFT JOIN erased USING (customer_id)),
sales AS (SELECT price, customer_id, name, email FROM typed_sales LEFT JOIN orders USING (order_id)),
ltv AS (SELECT customer_id, name, sum(price) AS revenue FROM sales GROUP BY ALL),
stored AS (
    SELECT 'bronze_customers' AS table_name, customer_id, name, email FROM erased
    UNION ALL SELECT 'silver_customers', customer_id, name, email FROM erased WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'silver_orders', customer_id, name, email FROM orders
    UNION ALL SELECT 'silver_sales', customer_id, name, email FROM sales
    UNION ALL SELECT 'gold_customer_ltv', customer_id, name, NULL FROM ltv
    UNION ALL (
        SELECT 'gold_high_value_customers', customer_id, name, NULL FROM ltv ORDER BY revenue DESC, customer_id, name LIMIT 20
    )
)
SELECT
    table_name, d.customer_id IS NOT NULL AS dormant, count(*) AS row_count,
    count(DISTINCT s.customer_id) AS customer_count, count(name) AS name_count, count(email) AS email_count
FROM stored s LEFT JOIN dormant_ids d USING (customer_id)
GROUP BY ALL
