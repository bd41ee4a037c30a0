WITH ranks AS (
    SELECT *,
        (row_number() OVER (PARTITION BY order_month ORDER BY order_count DESC, product_id))::INT AS popularity_rank
    FROM (
        SELECT
            date_trunc('month', order_date)::DATE AS order_month, product_id,
            count(*) AS order_count, coalesce(sum(price), 0) AS total_revenue
        FROM fact JOIN product_list USING (product)
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT r.*, p.popularity_rank AS previous_rank, p.popularity_rank - r.popularity_rank AS rank_gain
FROM ranks r
LEFT JOIN ranks p ON p.product_id = r.product_id AND p.order_month + INTERVAL 1 MONTH = r.order_month
