SELECT sale_id, order_id, coalesce(discount, 0)::DECIMAL(18, 2) AS discount FROM typed_sales
