WITH gold AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sum(price) AS revenue FROM fact GROUP BY ALL
),
sales AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        CASE WHEN o.order_id IS NULL THEN 'alone' WHEN status = 'CANCELLED' THEN 'cancelled' ELSE 'billed' END AS kind,
        coalesce(price, 0) AS unit, coalesce(total_amount, 0)::DECIMAL(28, 2) AS gross, coalesce(discount, 0) AS given,
        coalesce(s.tax, 0) AS taxed, coalesce(final_amount, 0) AS paid
    FROM latest_sales s LEFT JOIN latest_orders o ON o.order_id = s.order_id
)
SELECT
    g.order_month,
    coalesce(revenue, 0) AS gold_revenue,
    coalesce(sum(unit), 0) - coalesce(revenue, 0) AS repeats,
    coalesce(-sum(unit) FILTER (kind = 'cancelled'), 0) AS cancelled,
    coalesce(sum(gross - unit) FILTER (kind = 'billed'), 0) AS quantities,
    coalesce(-sum(given) FILTER (kind = 'billed'), 0) AS discounts,
    coalesce(sum(taxed) FILTER (kind = 'billed'), 0) AS tax,
    coalesce(sum(paid - gross + given - taxed) FILTER (kind = 'billed'), 0) AS miscalculated,
    coalesce(sum(paid) FILTER (kind = 'alone'), 0) AS without_order,
    gold_revenue + repeats + cancelled + quantities + discounts + tax + miscalculated + without_order AS billed_revenue
FROM gold g LEFT JOIN sales s ON s.order_month IS NOT DISTINCT FROM g.order_month
GROUP BY g.order_month, revenue
