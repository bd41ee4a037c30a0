WITH days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS snapshot_date FROM typed_orders
),
standing AS (
    SELECT snapshot_date, order_id, min(recency) AS recency, snapshot_date - min(load_date) AS age
    FROM days JOIN typed_orders ON load_date <= snapshot_date
    GROUP BY snapshot_date, order_id
)
SELECT
    snapshot_date, status AS order_status, list_max([band FOR band IN [0, 7, 14, 30] IF band <= age]) AS age_from_days,
    count(*) AS order_count, sum(coalesce(quantity * price::DECIMAL(38, 2), 0))::DECIMAL(38, 2) AS order_value
FROM standing JOIN typed_orders USING (order_id, recency)
WHERE status IN ('PLACED', 'SHIPPED')
GROUP BY 1, 2, 3
