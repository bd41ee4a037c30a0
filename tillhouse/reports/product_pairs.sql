WITH items AS (
    SELECT DISTINCT customer_id, order_date, product_id
    FROM typed_orders JOIN product_list USING (product)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
