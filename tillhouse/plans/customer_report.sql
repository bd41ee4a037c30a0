SELECT
    customer_id, customer_name,
    sum(price)::DOUBLE AS total_revenue,
    count(order_id) AS total_orders,
    sum(price)::DOUBLE / (count(order_id) + 1) AS clv,
    count(DISTINCT product) AS unique_products_bought
FROM fact
GROUP BY ALL
