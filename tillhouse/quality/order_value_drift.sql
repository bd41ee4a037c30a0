WITH cells AS (
    SELECT
        date_trunc('month', load_date)::DATE AS load_month,
        unnest(['product', 'quantity', 'price', 'order_status']) AS column_name,
        unnest([
            category,
            if(quantity BETWEEN 1 AND 5, quantity::TEXT, NULL),
            if(price BETWEEN 100 AND 2000, floor(price / 200)::TEXT, NULL),
            if(order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'), order_status, NULL)
        ]) AS bin
    FROM typed_orders LEFT JOIN product_list USING (product)
),
counts AS (
    SELECT
        m.load_month, column_name,
        count(*) FILTER (c.load_month = m.load_month) AS inside,
        count(*) FILTER (c.load_month <> m.load_month) AS outside
    FROM (SELECT DISTINCT load_month, column_name FROM cells) m JOIN cells c USING (column_name)
    GROUP BY m.load_month, column_name, bin
),
shares AS (
    SELECT *, (inside + 0.5) / sum(inside + 0.5) OVER w AS p, (outside + 0.5) / sum(outside + 0.5) OVER w AS q
    FROM counts
    WINDOW w AS (PARTITION BY load_month, column_name)
)
SELECT
    load_month, column_name, sum(inside)::BIGINT AS row_count,
    if(sum(outside) > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
    stability_index > 0.1 AS has_drifted
FROM shares
GROUP BY load_month, column_name
