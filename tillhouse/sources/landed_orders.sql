SELECT nullif(COLUMNS(* EXCLUDE (load_date, source_file))::TEXT, '') AS "\0", '2024-12-31' AS load_date
FROM raw_orders
