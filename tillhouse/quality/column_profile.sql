WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date, source_file))::TEXT AS "\0" FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date, source_file))::TEXT AS "\0" FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales', *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date, source_file))::TEXT AS "\0" FROM raw_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
