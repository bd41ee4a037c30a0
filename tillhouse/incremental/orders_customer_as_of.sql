SELECT
    order_id, o.customer_id, order_date, o.load_date,
    customer_name, email AS customer_email, country, c.load_date AS customer_load_date
FROM (SELECT *, row_number() OVER () AS row_no FROM typed_orders) o
LEFT JOIN typed_customers c ON c.customer_id = o.customer_id AND c.load_date <= o.order_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY c.recency) = 1
