SELECT sale_id, order_id, sale_date, total_amount, discount, tax, final_amount, load_date
FROM typed_sales
WHERE sale_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY sale_id)
