SELECT
    product,
    count(*) FILTER (status = 'PLACED') AS placed,
    count(*) FILTER (status = 'SHIPPED') AS shipped,
    count(*) FILTER (status = 'DELIVERED') AS delivered,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    count(*) - placed - shipped - delivered - cancelled AS other_status,
    cancelled / count(*) AS cancel_rate,
    coalesce(sum(price) FILTER (status = 'CANCELLED'), 0) AS cancelled_revenue
FROM latest_orders
GROUP BY product
