WITH sold AS (
    SELECT product, (order_date - DATE '2024-01-01') // 7 AS week_no, quantity, price
    FROM latest_orders
    WHERE order_date >= DATE '2024-01-01' AND quantity > 0 AND status IS DISTINCT FROM 'CANCELLED'
),
weeks AS (
    SELECT
        product_id, product, week_no,
        coalesce(sum(quantity), 0) AS sold_units, sum(quantity * price::DECIMAL(28, 2)) AS amount
    FROM (SELECT *, unnest(range(52)) AS week_no FROM product_list) LEFT JOIN sold USING (product, week_no)
    GROUP BY ALL
),
totals AS (
    SELECT
        product_id, product, sum(sold_units)::BIGINT AS units, coalesce(sum(amount), 0) AS order_value,
        stddev_pop(sold_units) / nullif(avg(sold_units), 0) AS weekly_variation
    FROM weeks
    GROUP BY ALL
),
shares AS (
    SELECT *,
        (sum(order_value) OVER (ORDER BY order_value DESC, product_id) - order_value)::DOUBLE
            / nullif(sum(order_value) OVER (), 0)::DOUBLE AS share_before
    FROM totals
)
SELECT
    * EXCLUDE (share_before),
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS value_class,
    CASE WHEN weekly_variation <= 0.5 + 1e-12 THEN 'X' WHEN weekly_variation <= 1 + 1e-12 THEN 'Y' ELSE 'Z' END
        AS demand_class
FROM shares
