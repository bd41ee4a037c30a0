SELECT
    o.customer_id, customer_name,
    coalesce(sum(final_amount), 0) AS net_revenue,
    count(*) AS sale_count,
    count(DISTINCT order_id) AS total_orders,
    net_revenue::DOUBLE / (total_orders + 1) AS clv
FROM latest_sales
JOIN latest_orders o USING (order_id)
LEFT JOIN latest_customers c ON c.customer_id = o.customer_id
WHERE o.customer_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
GROUP BY o.customer_id, customer_name
