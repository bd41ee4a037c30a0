WITH accounts AS (
    SELECT min(signup_date) AS signed_up, min(order_date) - min(signup_date) AS wait
    FROM typed_customers c LEFT JOIN typed_orders o ON o.customer_id = c.customer_id
    WHERE c.customer_id IS NOT NULL
    GROUP BY c.customer_id
)
SELECT
    date_trunc('month', signed_up)::DATE AS signup_month,
    count(*) AS customer_count,
    count(*) FILTER (wait IS NULL) AS never_ordered,
    count(*) FILTER (wait < 0) AS before_signup,
    count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30_days,
    count(*) FILTER (wait > 30) AS after_30_days,
    within_30_days / customer_count AS conversion_rate
FROM accounts
WHERE signed_up IS NOT NULL
GROUP BY signup_month
