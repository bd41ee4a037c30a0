SELECT * REPLACE (upper(replace(name, 'ß', 'SS')) AS name) FROM raw_customers
