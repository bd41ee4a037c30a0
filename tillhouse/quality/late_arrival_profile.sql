WITH lags AS (
    SELECT 'orders' AS table_name, (min(load_date) - min(order_date))::INT AS lag_days
    FROM typed_orders WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL
    SELECT 'sales', (min(load_date) - min(sale_date))::INT
    FROM typed_sales WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT DISTINCT
    table_name, lag_days,
    count(*) OVER (PARTITION BY table_name, lag_days) AS id_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS cumulative_share
FROM lags
WHERE lag_days IS NOT NULL
