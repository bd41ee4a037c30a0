SELECT
    o.customer_id, order_id, order_date, product, quantity, price, order_status,
    customer_name, email AS customer_email, country, signup_date
FROM typed_orders o
LEFT JOIN typed_customers c ON c.customer_id = o.customer_id
