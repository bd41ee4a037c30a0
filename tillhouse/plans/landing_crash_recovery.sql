WITH records AS (
    SELECT 'customers' AS table_name, load_date, concat(customer_id, name, email, country, signup_date) AS cells
    FROM raw_customers
    UNION ALL
    SELECT 'orders', load_date, concat(order_id, customer_id, order_date, product, quantity, price, order_status)
    FROM raw_orders
    UNION ALL
    SELECT 'sales', load_date, concat(sale_id, order_id, sale_date, total_amount, discount, tax, final_amount)
    FROM raw_sales
),
sizes AS (
    SELECT
        table_name, count(load_date) FILTER (load_date <= DATE '2024-11-30') AS old_rows, count(load_date) AS new_rows,
        coalesce(sum(length(cells)), 0)::BIGINT AS new_chars
    FROM (SELECT unnest(['customers', 'orders', 'sales']) AS table_name) LEFT JOIN records USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name, old_rows AS rows_after_write_crash, old_rows AS rows_after_swap_crash,
    new_rows AS final_rows, new_chars AS final_chars, old_rows AS other_date_rows
FROM sizes
