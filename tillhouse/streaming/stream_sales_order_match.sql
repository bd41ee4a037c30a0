SELECT
    sale_id, s.order_id, final_amount, s.load_date AS sale_load_date,
    customer_id, order_status, o.load_date AS order_load_date
FROM typed_sales s
LEFT JOIN raw_orders o ON o.order_id = s.order_id AND abs(o.load_date - s.load_date) <= 7
