SELECT
    'order_customer' AS link_name, customer_id::TEXT AS key_value, count(*) AS row_count,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'sale_order', order_id, count(*), min(load_date), max(load_date)
FROM raw_sales s
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)
GROUP BY order_id
