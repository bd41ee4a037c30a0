WITH records AS (
    SELECT 'customers' AS table_name, load_date, [customer_id::TEXT, name, email, country, signup_date] AS cells
    FROM raw_customers
    UNION ALL
    SELECT 'orders', load_date, [order_id, customer_id::TEXT, order_date, product, quantity, price, order_status]
    FROM raw_orders
    UNION ALL
    SELECT 'sales', load_date, [sale_id, order_id, sale_date, total_amount, discount, tax, final_amount]
    FROM raw_sales
)
SELECT
    table_name, load_date, count(*) AS row_count,
    sum(len([cell FOR cell IN cells IF coalesce(cell, '') = '']))::BIGINT AS empty_fields,
    sum(list_sum([length(coalesce(cell, '')) FOR cell IN cells]))::BIGINT AS char_count
FROM records
GROUP BY ALL
