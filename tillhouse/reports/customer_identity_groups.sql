WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM addresses a JOIN addresses b USING (address)
    WHERE contains(address, '@')
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
