SELECT order_id, customer_id, order_date, product, quantity, price, order_status FROM typed_orders
