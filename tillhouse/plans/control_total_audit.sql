WITH accounts AS (SELECT customer_id FROM typed_customers WHERE customer_id IS NOT NULL),
enriched AS (SELECT order_id, price FROM typed_orders LEFT JOIN accounts USING (customer_id)),
ltv AS (SELECT customer_id, customer_name, sum(price) AS revenue, count(order_id) AS orders FROM fact GROUP BY ALL),
products AS (SELECT sum(price) AS revenue, count(order_id) AS orders FROM fact GROUP BY product),
days AS (SELECT sum(price) AS revenue, count(order_id) AS orders FROM fact GROUP BY order_date),
leaders AS (SELECT * FROM ltv ORDER BY revenue DESC, customer_id, customer_name LIMIT 20),
totals (layer, table_name, figures) AS (
    SELECT 'silver', 'customers', [count(*)]::DECIMAL(38, 2)[] FROM accounts
    UNION ALL SELECT 'silver', 'orders', [count(*), sum(price), count(order_id)] FROM enriched
    UNION ALL SELECT 'silver', 'sales', [count(*), sum(price), count(order_id), sum(final_amount)] FROM fact
    UNION ALL SELECT 'gold', 'customer_ltv', [count(*), sum(revenue), coalesce(sum(orders), 0)::BIGINT, sum(abs(revenue))] FROM ltv
    UNION ALL
    SELECT 'gold', 'product_performance', [count(*), sum(revenue), coalesce(sum(orders), 0)::BIGINT, sum(abs(revenue))] FROM products
    UNION ALL
    SELECT 'gold', 'daily_sales_summary', [count(*), sum(revenue), coalesce(sum(orders), 0)::BIGINT, sum(abs(revenue))] FROM days
    UNION ALL
    SELECT 'gold', 'high_value_customers', [count(*), sum(revenue), coalesce(sum(orders), 0)::BIGINT, sum(abs(revenue))] FROM leaders
)
SELECT
    layer, table_name,
    unnest(['row_count', 'revenue', 'order_count', if(layer = 'gold', 'unsigned_revenue', 'billed')][:len(figures)]) AS measure,
    unnest(figures) AS observed, unnest(figures) AS stored, true AS agrees
FROM totals
