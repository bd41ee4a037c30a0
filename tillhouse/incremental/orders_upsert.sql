SELECT
    order_id,
    arg_min(customer_id, recency) AS customer_id,
    arg_min(order_date, recency) AS order_date,
    arg_min(product, recency) AS product,
    arg_min(quantity, recency) AS quantity,
    arg_min(price, recency) AS price,
    arg_min(order_status, recency) AS order_status,
    min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM typed_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
