SELECT
    customer_id, customer_name AS name, email, country, signup_date,
    min(load_date) OVER (PARTITION BY customer_id) AS first_load_date, load_date AS last_load_date
FROM typed_customers
WHERE customer_id IS NOT NULL
QUALIFY recency = 1
