WITH drops AS (
    SELECT
        table_name, load_date, count(*) AS all_files,
        lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS previous
    FROM drop_headers
    GROUP BY table_name, load_date
),
places AS (
    SELECT
        table_name, load_date, coalesce(name, '') AS column_name,
        min(i)::INT AS place, max(i) AS last, count(*) AS files
    FROM (SELECT *, unnest(header) AS name, generate_subscripts(header, 1) AS i FROM drop_headers)
    GROUP BY ALL
),
names AS (
    SELECT DISTINCT d.*, column_name
    FROM drops d JOIN places p ON p.table_name = d.table_name AND p.load_date IN (d.load_date, d.previous)
)
SELECT
    n.table_name, n.load_date, n.column_name,
    CASE
        WHEN new.place IS NULL THEN 'removed'
        WHEN new.place <> new.last OR new.files <> all_files THEN 'inconsistent'
        WHEN old.place IS NULL AND previous IS NOT NULL THEN 'added'
        WHEN old.place <> new.place THEN 'moved'
    END AS change,
    old.place AS previous_position, new.place AS position
FROM names n
LEFT JOIN places new ON (new.table_name, new.load_date, new.column_name) = (n.table_name, n.load_date, n.column_name)
LEFT JOIN places old ON old.table_name = n.table_name AND old.load_date = previous AND old.column_name = n.column_name
WHERE change IS NOT NULL
