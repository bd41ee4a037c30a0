WITH priced AS (
    SELECT
        order_id, product, price,
        median(price::DECIMAL(28, 3)) OVER (PARTITION BY product) AS middle,
        count(*) OVER (PARTITION BY product) AS product_orders
    FROM latest_orders
    WHERE product IS NOT NULL AND price IS NOT NULL
)
SELECT order_id, product, price, middle::DOUBLE AS median_price, product_orders
FROM priced
WHERE price > middle * 2 OR price < middle * 0.5
