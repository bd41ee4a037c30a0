WITH facts AS (
    SELECT order_id, count(*) AS fact_rows, coalesce(sum(price), 0) AS fact_revenue FROM fact GROUP BY ALL
)
SELECT
    order_id, sale_rows, order_rows, fact_rows, fact_revenue,
    fact_revenue - coalesce(price, 0) AS excess_revenue
FROM facts
JOIN latest_orders USING (order_id)
JOIN (SELECT order_id, count(*) AS sale_rows FROM raw_sales GROUP BY ALL) USING (order_id)
JOIN (SELECT order_id, count(*) AS order_rows FROM raw_orders GROUP BY ALL) USING (order_id)
WHERE fact_rows > 1
