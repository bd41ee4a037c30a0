WITH calendar AS (
    SELECT category, DATE '2024-01-01' + unnest(range(366))::INT AS order_date
    FROM (SELECT DISTINCT category FROM product_list)
),
days AS (
    SELECT category, order_date, coalesce(sum(price), 0) AS revenue
    FROM calendar
    LEFT JOIN (SELECT category, order_date, price FROM latest_orders JOIN product_list USING (product))
        USING (category, order_date)
    GROUP BY ALL
),
compared AS (
    SELECT *, median(revenue::DECIMAL(34, 3)) OVER (
        PARTITION BY category, dayofweek(order_date) ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS usual
    FROM days
)
SELECT category, order_date, revenue, usual::DOUBLE AS usual_revenue, if(revenue > usual, 'high', 'low') AS direction
FROM compared
WHERE order_date >= DATE '2024-02-26' AND usual > 0 AND (revenue > usual * 2 OR revenue * 2 < usual)
