WITH cells(table_name, row_key, source_file, cell) AS (
    SELECT 'customers', customer_id::TEXT, source_file, unnest([
        ('customer_id', customer_id::TEXT, true, true),
        ('signup_date', raw.signup_date, signup_date IS NOT NULL, true)
    ]::STRUCT(name TEXT, text TEXT, readable BOOL, allowed BOOL)[])
    FROM typed_customers
    UNION ALL
    SELECT 'orders', order_id, source_file, unnest([
        ('order_id', order_id, true, true),
        ('customer_id', customer_id::TEXT, true, true),
        ('order_date', raw.order_date, order_date IS NOT NULL, true),
        ('quantity', raw.quantity, quantity IS NOT NULL, quantity BETWEEN 1 AND 5),
        ('price', raw.price, price IS NOT NULL, price BETWEEN 100 AND 2000),
        ('order_status', order_status, true, order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
    ]::STRUCT(name TEXT, text TEXT, readable BOOL, allowed BOOL)[])
    FROM typed_orders
    UNION ALL
    SELECT 'sales', sale_id, source_file, unnest([
        ('sale_id', sale_id, true, true),
        ('order_id', order_id, true, true),
        ('sale_date', raw.sale_date, sale_date IS NOT NULL, true),
        ('total_amount', raw.total_amount, total_amount IS NOT NULL, true),
        ('discount', raw.discount, discount IS NOT NULL, true),
        ('tax', raw.tax, tax IS NOT NULL, true),
        ('final_amount', raw.final_amount, final_amount IS NOT NULL, true)
    ]::STRUCT(name TEXT, text TEXT, readable BOOL, allowed BOOL)[])
    FROM typed_sales
)
SELECT
    table_name, row_key, source_file, cell.name AS column_name,
    CASE
        WHEN cell.text IS NULL THEN if(cell.name IN ('customer_id', 'order_id', 'sale_id'), 'missing_key', NULL)
        WHEN NOT cell.readable THEN 'unreadable'
        WHEN NOT cell.allowed THEN 'out_of_range'
    END AS reason,
    cell.text AS raw_value
FROM cells
WHERE reason IS NOT NULL
