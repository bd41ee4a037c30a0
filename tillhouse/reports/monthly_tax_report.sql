SELECT
    date_trunc('month', sale_date)::DATE AS sale_month,
    upper(replace(trim(c.country, ' '), 'ß', 'SS')) AS country,
    count(*) AS sale_count,
    count(*) FILTER (s.total_amount < 0) AS refund_count,
    coalesce(sum(s.total_amount), 0) AS total_amount,
    coalesce(sum(s.discount), 0) AS discount,
    coalesce(sum(s.tax), 0) AS tax,
    coalesce(sum(s.final_amount), 0) AS final_amount
FROM latest_sales s LEFT JOIN latest_orders USING (order_id) LEFT JOIN latest_customers c USING (customer_id)
GROUP BY ALL
