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
),
versions AS (SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY load_date))::INT AS version_no FROM starts)
SELECT sale_id, sale_date, v.customer_id, version_no, country, product_id, category, quantity, final_amount
FROM latest_sales s
LEFT JOIN latest_orders o USING (order_id)
LEFT JOIN product_list USING (product)
LEFT JOIN versions v ON v.customer_id = o.customer_id AND (version_no = 1 OR v.load_date <= sale_date)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY version_no DESC) = 1
