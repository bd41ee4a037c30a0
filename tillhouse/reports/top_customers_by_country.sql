SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC, customer_id, customer_name))::INT
        AS country_rank,
    customer_id, customer_name, total_revenue, total_orders,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY country), 0)::DOUBLE AS country_share
FROM (
    SELECT
        country, customer_id, customer_name,
        coalesce(sum(price), 0) AS total_revenue, count(order_id) AS total_orders
    FROM fact GROUP BY ALL
)
QUALIFY country_rank <= 20
