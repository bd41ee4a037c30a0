SELECT
    (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS revenue_rank,
    *,
    total_revenue::DOUBLE / (total_orders + 1) AS clv
FROM (
    SELECT customer_id, coalesce(sum(price), 0) AS total_revenue, count(*) AS total_orders
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
    GROUP BY ALL
)
QUALIFY revenue_rank <= 20
