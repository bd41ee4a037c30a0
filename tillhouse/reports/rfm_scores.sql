SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id, (DATE '2024-12-31' - max(order_date))::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(price), 0) AS revenue
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND year(order_date) = 2024
    GROUP BY ALL
)
