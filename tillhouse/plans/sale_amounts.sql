-- Without sale_id, whose value is random.
SELECT
    order_id, order_date AS sale_date,
    (quantity * price::DECIMAL(28, 2))::DECIMAL(38, 2) AS total_amount,
    round(total_amount * 0.125, 2)::DECIMAL(38, 2) AS discount,
    round((total_amount - discount) * 0.1, 2)::DECIMAL(38, 2) AS tax,
    (total_amount - discount + tax)::DECIMAL(38, 2) AS final_amount
FROM typed_orders
