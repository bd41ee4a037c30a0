WITH moments (moment, load_date) AS (
    VALUES
        ('before', DATE '2024-12-30'), ('failed', DATE '2024-12-30'), ('pending', DATE '2024-12-30'),
        ('after', DATE '2024-12-31')
),
names AS (
    SELECT DISTINCT table_name, load_date, array_to_string(header || ['load_date', 'source_file'], ',') AS column_names
    FROM drop_headers
)
SELECT
    table_name, moment, column_names, count(source_file) AS row_count,
    coalesce(sum(list_count(cells[:len(header)])), 0)::BIGINT AS filled_cells
FROM moments JOIN names USING (load_date) LEFT JOIN drop_records USING (table_name, load_date)
GROUP BY ALL
