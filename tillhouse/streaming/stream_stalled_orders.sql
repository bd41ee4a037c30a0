SELECT
    order_id, first_load_date, first_load_date + 14 AS due_date,
    count(*) FILTER (status = 'SHIPPED') > 0 AS was_shipped
FROM (SELECT *, min(load_date) OVER (PARTITION BY order_id) AS first_load_date FROM typed_orders)
WHERE order_id IS NOT NULL
  AND load_date <= first_load_date + 14
  AND first_load_date + 14 < (SELECT max(load_date) FROM raw_orders)
GROUP BY order_id, first_load_date
HAVING count(*) FILTER (status IN ('DELIVERED', 'CANCELLED')) = 0
