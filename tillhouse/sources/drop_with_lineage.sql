SELECT
    sale_id, order_id, sale_date, total_amount, discount, tax, final_amount,
    load_date::TEXT AS load_date, source_file
FROM drop_records
WHERE table_name = 'sales' AND load_date = DATE '2024-12-31'
