WITH gaps AS (
    SELECT *, (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM typed_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    customer_id, count(*) AS order_days, max(order_date) AS last_order_date,
    min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
