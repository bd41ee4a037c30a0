WITH old AS (
    SELECT order_date, sum(price) AS revenue, count(*) AS orders
    FROM typed_sales s
    JOIN typed_orders o ON o.order_id = s.order_id AND o.load_date <= DATE '2024-11-30'
    LEFT JOIN typed_customers c ON c.customer_id = o.customer_id AND c.load_date <= DATE '2024-11-30'
    WHERE s.load_date <= DATE '2024-11-30'
    GROUP BY ALL
),
new AS (SELECT order_date, sum(price) AS revenue, count(*) AS orders FROM fact GROUP BY ALL)
SELECT
    order_date,
    coalesce(old.revenue, 0) AS old_revenue,
    coalesce(new.revenue, 0) AS new_revenue,
    new_revenue - old_revenue AS revenue_change,
    coalesce(old.orders, 0) AS old_orders,
    coalesce(new.orders, 0) AS new_orders
FROM old FULL JOIN new USING (order_date)
WHERE order_date <= DATE '2024-11-30' AND (old_revenue <> new_revenue OR old_orders <> new_orders)
