SELECT
    grouping(country, category, order_month)::INT AS rolled_up, country, category, order_month,
    coalesce(sum(price), 0) AS total_revenue, coalesce(sum(discount), 0) AS total_discounts,
    count(order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fact LEFT JOIN product_list USING (product))
GROUP BY CUBE (country, category, order_month)
HAVING count(*) > 0
