WITH days AS (SELECT DATE '2024-01-01' + unnest(range(366))::INT AS order_date),
visits AS (
    SELECT order_date AS bought_on, customer_id, sum(price) AS revenue
    FROM fact
    WHERE year(order_date) = 2024
    GROUP BY ALL
),
windows AS (
    SELECT
        order_date,
        coalesce(sum(revenue) FILTER (order_date = bought_on), 0) AS daily_revenue,
        coalesce(sum(revenue) FILTER (order_date - bought_on < 7), 0) AS revenue_7d,
        coalesce(sum(revenue) FILTER (order_date - bought_on < 28), 0) AS revenue_28d,
        coalesce(sum(revenue), 0) AS revenue_ytd,
        count(DISTINCT customer_id) FILTER (order_date - bought_on < 28) AS customers_28d
    FROM days LEFT JOIN visits ON bought_on <= order_date
    GROUP BY ALL
)
SELECT *, daily_revenue::DOUBLE / nullif(lag(daily_revenue, 7) OVER (ORDER BY order_date), 0)::DOUBLE - 1 AS week_change
FROM windows
