SELECT customer_id, customer_name, email AS customer_email, country, signup_date
FROM typed_customers
WHERE customer_id IS NOT NULL
