WITH days AS (
    SELECT customer_id, name, email, country, load_date
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY recency) = 1
),
starts AS (
    SELECT * FROM days
    QUALIFY [name, email, country] IS DISTINCT FROM
        lag([name, email, country]) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT
    customer_id, (row_number() OVER by_day)::INT AS version_no, name, email, country,
    load_date AS valid_from, lead(load_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY load_date)
