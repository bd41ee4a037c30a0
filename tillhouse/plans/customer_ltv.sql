SELECT
    customer_id, customer_name,
    sum(price)::DOUBLE AS total_revenue,
    sum(price)::DOUBLE / nullif(count(price), 0) AS avg_order_value,
    count(order_id) AS total_orders,
    max(order_date) AS last_order_date,
    min(order_date) AS first_order_date,
    count(DISTINCT product) AS unique_products_bought,
    max(order_date) - min(order_date) AS days_customer_active,
    sum(price)::DOUBLE / (count(order_id) + 1) AS clv
FROM fact
GROUP BY ALL
