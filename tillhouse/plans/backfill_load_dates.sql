WITH drops AS (
    SELECT load_date, table_name, count(DISTINCT header) AS headers
    FROM drop_files LEFT JOIN drop_headers USING (file_path, table_name, load_date)
    GROUP BY ALL
),
days AS (SELECT load_date, count(*) FILTER (headers = 1) = 3 AS succeeded FROM drops GROUP BY ALL),
records AS (
    SELECT
        load_date, table_name, order_id,
        if(regexp_full_match(customer_id, ' *-?\d+ *'), try_cast(customer_id AS BIGINT), NULL) AS customer,
        if(regexp_full_match(price, ' *-?\d+(\.\d+)? *'), try_cast(price AS DECIMAL(18, 2)), NULL) AS unit_price
    FROM drop_records
),
counts AS (
    SELECT
        load_date,
        count(customer) FILTER (table_name = 'customers') AS customer_rows,
        count(*) FILTER (table_name = 'orders') AS order_rows,
        count(*) FILTER (table_name = 'sales') AS sale_rows
    FROM records GROUP BY ALL
),
facts AS (
    SELECT s.load_date, count(*) AS fact_rows, sum(o.unit_price)::DOUBLE AS total_revenue
    FROM records s
    LEFT JOIN records o ON o.table_name = 'orders' AND o.load_date = s.load_date AND o.order_id = s.order_id
    LEFT JOIN records c ON c.table_name = 'customers' AND c.load_date = s.load_date AND c.customer = o.customer
    WHERE s.table_name = 'sales'
    GROUP BY ALL
)
SELECT
    load_date, succeeded,
    if(succeeded, coalesce(customer_rows, 0), NULL) AS customer_rows,
    if(succeeded, coalesce(order_rows, 0), NULL) AS order_rows,
    if(succeeded, coalesce(sale_rows, 0), NULL) AS sale_rows,
    if(succeeded, coalesce(fact_rows, 0), NULL) AS fact_rows,
    if(succeeded, total_revenue, NULL) AS total_revenue
FROM days LEFT JOIN counts USING (load_date) LEFT JOIN facts USING (load_date)
