SELECT
    customer_id, customer_name,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    max(order_date) - min(order_date) AS days_customer_active
FROM fact
GROUP BY ALL
