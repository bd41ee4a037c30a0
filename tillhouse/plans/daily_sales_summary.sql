SELECT
    order_date,
    sum(price)::DOUBLE AS daily_revenue,
    count(order_id) AS daily_orders,
    count(DISTINCT customer_id) AS unique_customers,
    sum(price)::DOUBLE / nullif(count(price), 0) AS avg_order_price,
    coalesce(sum(discount), 0)::DOUBLE AS total_discount_amount
FROM fact
GROUP BY ALL
ORDER BY order_date DESC
