WITH pairs AS (
    SELECT
        sale_id, s.order_id, s.load_date, sale_date, order_date, tax, final_amount,
        total_amount::DECIMAL(28, 2) AS gross, coalesce(discount, 0) AS given,
        quantity * price::DECIMAL(28, 2) AS ordered
    FROM typed_sales s LEFT JOIN latest_orders o ON o.order_id = s.order_id
)
SELECT
    sale_id, order_id, load_date,
    abs(gross - ordered) <= 0.01 AS total_ok,
    if(gross IS NULL, NULL, given BETWEEN 0 AND 0.2 * gross + 0.01) AS discount_ok,
    abs(tax - 0.1 * (gross - given)) <= 0.01 AS tax_ok,
    abs(final_amount - (gross - given + tax)) <= 0.01 AS final_ok,
    sale_date = order_date AS date_ok
FROM pairs
WHERE NOT (total_ok AND discount_ok AND tax_ok AND final_ok AND date_ok)
