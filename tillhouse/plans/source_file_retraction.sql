WITH present AS (
    SELECT source_file, is_after
    FROM (SELECT source_file FROM raw_customers UNION SELECT source_file FROM raw_orders UNION SELECT source_file FROM raw_sales),
        (SELECT unnest([false, true]) AS is_after)
    WHERE NOT (is_after AND (ends_with(source_file, '_retry.csv') OR contains(source_file, '/2024-11-30/')))
),
c AS (SELECT is_after, customer_id, customer_name FROM typed_customers JOIN present USING (source_file)),
o AS (SELECT is_after, order_id, customer_id, order_date, product, price FROM typed_orders JOIN present USING (source_file)),
s AS (SELECT is_after, order_id FROM typed_sales JOIN present USING (source_file)),
enriched AS (SELECT * FROM o LEFT JOIN c USING (is_after, customer_id)),
sold AS (SELECT * FROM s LEFT JOIN enriched USING (is_after, order_id)),
ltv AS (SELECT is_after, customer_id, customer_name, sum(price) AS revenue FROM sold GROUP BY ALL),
stored AS (
    SELECT 'bronze.customers' AS name, is_after, NULL AS revenue FROM c
    UNION ALL SELECT 'bronze.orders', is_after, NULL FROM o
    UNION ALL SELECT 'bronze.sales', is_after, NULL FROM s
    UNION ALL SELECT 'silver.customers', is_after, NULL FROM c WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'silver.orders', is_after, price FROM enriched
    UNION ALL SELECT 'silver.sales', is_after, price FROM sold
    UNION ALL SELECT 'gold.customer_ltv', is_after, revenue FROM ltv
    UNION ALL SELECT 'gold.product_performance', is_after, sum(price) FROM sold GROUP BY is_after, product
    UNION ALL SELECT 'gold.daily_sales_summary', is_after, sum(price) FROM sold GROUP BY is_after, order_date
    UNION ALL SELECT 'gold.high_value_customers', is_after, revenue FROM ltv
    QUALIFY row_number() OVER (PARTITION BY is_after ORDER BY revenue DESC, customer_id, customer_name) <= 20
),
names AS (
    SELECT unnest([
        'bronze.customers', 'bronze.orders', 'bronze.sales', 'silver.customers', 'silver.orders', 'silver.sales',
        'gold.customer_ltv', 'gold.product_performance', 'gold.daily_sales_summary', 'gold.high_value_customers'
    ]) AS name
)
SELECT
    split_part(name, '.', 1) AS layer, split_part(name, '.', 2) AS table_name,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    (sum(revenue) FILTER (NOT is_after))::DOUBLE AS revenue_before, (sum(revenue) FILTER (is_after))::DOUBLE AS revenue_after
FROM names LEFT JOIN stored USING (name)
GROUP BY name
