SELECT
    product_id, product,
    sum(price)::DOUBLE AS total_revenue,
    count(order_id) AS order_count,
    sum(price)::DOUBLE / nullif(count(price), 0) AS avg_sale_price,
    coalesce(sum(discount), 0)::DOUBLE AS total_discounts
FROM fact LEFT JOIN product_list USING (product)
GROUP BY ALL
