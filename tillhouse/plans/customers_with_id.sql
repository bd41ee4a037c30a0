SELECT customer_id, name, email, country, signup_date, load_date, source_file
FROM typed_customers
WHERE customer_id IS NOT NULL
