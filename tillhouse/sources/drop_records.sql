SELECT order_id, customer_id, order_date, product, quantity, price, order_status
FROM drop_records
WHERE table_name = 'orders' AND load_date = DATE '2024-12-31'
