SELECT
    *,
    row_number() OVER by_revenue AS revenue_rank,
    (sum(total_revenue) OVER by_revenue)::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT customer_id, customer_name, coalesce(sum(price), 0) AS total_revenue FROM fact GROUP BY ALL)
WINDOW by_revenue AS (ORDER BY total_revenue DESC, customer_id, customer_name)
