WITH expected(table_name, names) AS (
    VALUES
        ('customers', ['customer_id', 'name', 'email', 'country', 'signup_date']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'product', 'quantity', 'price', 'order_status']),
        ('sales', ['sale_id', 'order_id', 'sale_date', 'total_amount', 'discount', 'tax', 'final_amount'])
),
checked AS (
    SELECT
        f.file_path, f.table_name, f.load_date,
        CASE WHEN h.header = names THEN 'ok' WHEN list_sort(h.header) = list_sort(names) THEN 'reordered'
            ELSE 'changed' END AS verdict,
        count(cells) AS record_count,
        count(*) FILTER (len(cells) < len(h.header)) AS short_records,
        count(*) FILTER (len(cells) > len(h.header)) AS long_records
    FROM drop_files f
    JOIN expected USING (table_name)
    LEFT JOIN drop_headers h ON h.file_path = f.file_path
    LEFT JOIN drop_records r ON r.source_file = f.file_path
    GROUP BY ALL
)
SELECT
    file_path, coalesce(verdict, 'ignored') AS verdict, table_name, load_date,
    record_count, short_records, long_records
FROM (SELECT DISTINCT file_path FROM landing_lines) LEFT JOIN checked USING (file_path)
