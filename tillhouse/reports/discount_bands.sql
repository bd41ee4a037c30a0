WITH sales AS (
    SELECT *,
        (coalesce(discount, 0)::DECIMAL(28, 2) * 2000)::HUGEINT AS scaled,
        (total_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM latest_sales WHERE total_amount > 0
)
SELECT
    category,
    (5 * (scaled // cents - (scaled % cents < 0)::INT))::BIGINT AS discount_band,
    count(*) AS sale_count, sum(total_amount) AS gross_amount,
    coalesce(sum(discount), 0) AS discount_amount, avg(quantity) AS mean_quantity
FROM sales LEFT JOIN latest_orders USING (order_id) LEFT JOIN product_list USING (product)
GROUP BY ALL
