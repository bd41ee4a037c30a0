SELECT
    order_id, customer_id, order_date, product, quantity, price, order_status,
    load_date::TEXT AS load_date, source_file
FROM drop_records
WHERE table_name = 'orders'
  AND header = ['order_id', 'customer_id', 'order_date', 'product', 'quantity', 'price', 'order_status']
