WITH items AS (
    SELECT DISTINCT customer_id, product_id
    FROM raw_orders JOIN product_list USING (product)
    WHERE customer_id IS NOT NULL
),
sets(product_1, product_2, product_3) AS (
    SELECT product_id, NULL::BIGINT, NULL::BIGINT FROM items
    UNION ALL
    SELECT a.product_id, b.product_id, NULL
    FROM items a JOIN items b USING (customer_id) WHERE a.product_id < b.product_id
    UNION ALL
    SELECT a.product_id, b.product_id, c.product_id
    FROM items a JOIN items b USING (customer_id) JOIN items c USING (customer_id)
    WHERE a.product_id < b.product_id AND b.product_id < c.product_id
),
customers AS (SELECT count(DISTINCT customer_id) AS n FROM items)
SELECT product_1, product_2, product_3, count(*) AS customer_count, count(*) / (SELECT n FROM customers) AS support
FROM sets
GROUP BY product_1, product_2, product_3
HAVING count(*) >= 2 AND count(*) * 500 >= (SELECT n FROM customers)
