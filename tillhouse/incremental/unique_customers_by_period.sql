SELECT
    grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'day'), order_date))::DATE AS period_start,
    count(DISTINCT customer_id) AS unique_customers, count(order_id) AS order_count, sum(price)::DOUBLE AS revenue
FROM fact, (SELECT unnest(['day', 'week', 'month', 'quarter', 'year', 'all']) AS grain)
WHERE order_date IS NOT NULL OR grain = 'all'
GROUP BY 1, 2
