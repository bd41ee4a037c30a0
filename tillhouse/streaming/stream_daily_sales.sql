SELECT
    sale_date,
    count(*) FILTER (load_date - sale_date <= 7) AS sale_count,
    coalesce(sum(discount) FILTER (load_date - sale_date <= 7), 0) AS total_discount,
    coalesce(sum(final_amount) FILTER (load_date - sale_date <= 7), 0) AS total_final,
    count(*) FILTER (load_date - sale_date > 7) AS late_count
FROM typed_sales
WHERE sale_date <= load_date
GROUP BY ALL
