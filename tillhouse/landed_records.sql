-- The non-blank lines of every drop file, split into fields, and the records under their header.
drop_files AS (
    SELECT DISTINCT
        file_path,
        split_part(file_path, '/', 2) AS table_name,
        try_cast(split_part(file_path, '/', 3) AS DATE) AS load_date
    FROM landing_lines
    WHERE regexp_full_match(file_path, 'raw/(customers|orders|sales)/\d{4}-\d\d-\d\d/[^/]*\.csv')
      AND try_cast(split_part(file_path, '/', 3) AS DATE) >= DATE '0001-01-01'
),
drop_lines AS (
    SELECT
        file_path, table_name, load_date,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        [
            nullif(if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM landing_lines JOIN drop_files USING (file_path)
    WHERE trim(line_text, ' ') <> ''
),
drop_headers AS (
    SELECT file_path, table_name, load_date, cells AS header FROM drop_lines WHERE place = 1
),
drop_records AS (
    SELECT
        l.table_name, l.load_date, l.file_path AS source_file, header, cells,
        cells[list_position(header, 'customer_id')] AS customer_id,
        cells[list_position(header, 'name')] AS name,
        cells[list_position(header, 'email')] AS email,
        cells[list_position(header, 'country')] AS country,
        cells[list_position(header, 'signup_date')] AS signup_date,
        cells[list_position(header, 'order_id')] AS order_id,
        cells[list_position(header, 'order_date')] AS order_date,
        cells[list_position(header, 'product')] AS product,
        cells[list_position(header, 'quantity')] AS quantity,
        cells[list_position(header, 'price')] AS price,
        cells[list_position(header, 'order_status')] AS order_status,
        cells[list_position(header, 'sale_id')] AS sale_id,
        cells[list_position(header, 'sale_date')] AS sale_date,
        cells[list_position(header, 'total_amount')] AS total_amount,
        cells[list_position(header, 'discount')] AS discount,
        cells[list_position(header, 'tax')] AS tax,
        cells[list_position(header, 'final_amount')] AS final_amount
    FROM drop_lines l JOIN drop_headers USING (file_path)
    WHERE place > 1
)
