SELECT
    table_name, customer_id, name, email, country, signup_date,
    order_id, order_date, product, quantity, price, order_status,
    sale_id, sale_date, total_amount, discount, tax, final_amount,
    load_date::TEXT AS load_date, source_file
FROM drop_records
WHERE load_date = DATE '2024-12-31'
