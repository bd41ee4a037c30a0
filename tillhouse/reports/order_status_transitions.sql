WITH reached AS (
    SELECT order_id, status, list_position(['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'], status) AS place,
        min(load_date) AS reached_on
    FROM typed_orders
    WHERE order_id IS NOT NULL AND place IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT status AS from_status, lead(status) OVER path AS to_status, lead(reached_on) OVER path - reached_on AS waited
    FROM reached
    WINDOW path AS (PARTITION BY order_id ORDER BY reached_on, place)
)
SELECT from_status, to_status, count(*) AS order_count, avg(waited) AS mean_days, max(waited)::INT AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
