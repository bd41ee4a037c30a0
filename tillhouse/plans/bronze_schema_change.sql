WITH names AS (
    SELECT DISTINCT table_name, header || ['load_date', 'source_file'] AS names
    FROM drop_headers WHERE load_date = DATE '2024-12-30'
),
places AS (
    SELECT table_name, names, unnest(range(1, len(names) + 1))::INT AS column_position FROM names
)
SELECT
    p.table_name, column_position, names[column_position] AS column_name,
    count(r.source_file) AS row_count,
    count(r.source_file) FILTER (column_position > len(header) OR cells[column_position] IS NOT NULL) AS filled_count
FROM places p
LEFT JOIN drop_records r ON r.table_name = p.table_name AND r.load_date = DATE '2024-12-30'
GROUP BY ALL
