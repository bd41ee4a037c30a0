WITH months AS (SELECT make_date(2024, unnest(range(1, 13)), 1) AS order_month),
states AS (
    SELECT
        order_month, customer_id,
        bool_or(date_diff('month', order_date, order_month) = 0) AS active_now,
        bool_or(date_diff('month', order_date, order_month) = 1) AS last_month,
        bool_or(order_date < order_month) AS earlier
    FROM months
    LEFT JOIN typed_orders ON customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month,
    count(*) FILTER (active_now) AS active_customers,
    count(*) FILTER (active_now AND NOT earlier) AS new_customers,
    count(*) FILTER (active_now AND last_month) AS retained_customers,
    count(*) FILTER (active_now AND earlier AND NOT last_month) AS returning_customers,
    count(*) FILTER (last_month AND NOT active_now) AS lapsed_customers
FROM states
GROUP BY ALL
