SELECT
    order_id, o.customer_id, order_date, price, o.load_date, product_id,
    customer_name, country, c.customer_id IS NOT NULL AS known_customer
FROM typed_orders o
LEFT JOIN product_list USING (product)
LEFT JOIN latest_customers c ON c.customer_id = o.customer_id
