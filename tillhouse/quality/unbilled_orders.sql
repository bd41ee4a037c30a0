SELECT
    order_id, customer_id, order_date, order_status,
    (quantity * price::DECIMAL(28, 2))::DECIMAL(38, 2) AS order_value,
    ((SELECT max(load_date) FROM raw_orders) - order_date)::INT AS days_open
FROM latest_orders o
WHERE status IS DISTINCT FROM 'CANCELLED'
  AND NOT EXISTS (SELECT 1 FROM raw_sales s WHERE s.order_id = o.order_id)
