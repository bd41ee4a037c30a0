-- The sales are joined by their plain keys here, which the tokens must reproduce.
WITH secret AS (
    SELECT
        unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_key,
        unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_key
    FROM (SELECT place, ascii(substring('share-2024', place, 1)) AS byte FROM range(1, 65) places (place))
),
bought AS (
    SELECT customer_id, count(*) AS sale_rows, sum(price) AS revenue
    FROM typed_sales JOIN typed_orders USING (order_id) GROUP BY ALL
),
grouped AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY country, year(signup_date)) >= 5 AS is_safe FROM typed_customers
)
SELECT
    sha256(outer_key || unhex(sha256(inner_key || encode(customer_id::TEXT)))) AS customer_token,
    sha256(outer_key || unhex(sha256(inner_key || encode(lower(trim(email, ' ')))))) AS email_token,
    if(is_safe, country, NULL) AS country, if(is_safe, year(signup_date), NULL)::INT AS signup_year,
    coalesce(sale_rows, 0) AS sale_rows, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue
FROM grouped LEFT JOIN bought USING (customer_id), secret
