-- The sent rows with their types. Recency 1 is a key's latest row, and raw holds the row as sent.
typed_customers AS (
    SELECT
        customer_id, name, email, country,
        if(regexp_full_match(r.signup_date, ' *\d{4}-\d\d-\d\d *') AND trim(r.signup_date) >= '0001',
           try_cast(r.signup_date AS DATE), NULL) AS signup_date,
        load_date, source_file, r AS raw,
        upper(replace(name, 'ß', 'SS')) AS customer_name,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY load_date DESC, name DESC, email DESC, country DESC, r.signup_date DESC
        ) AS recency
    FROM sent_customers r
),
typed_orders AS (
    SELECT
        order_id, customer_id,
        if(regexp_full_match(r.order_date, ' *\d{4}-\d\d-\d\d *') AND trim(r.order_date) >= '0001',
           try_cast(r.order_date AS DATE), NULL) AS order_date,
        product,
        if(regexp_full_match(r.quantity, ' *-?\d+ *'), try_cast(r.quantity AS INT), NULL) AS quantity,
        if(regexp_full_match(r.price, ' *-?\d+(\.\d+)? *'),
           try_cast(r.price AS DECIMAL(18, 2)), NULL) AS price,
        order_status, load_date, source_file, r AS raw,
        upper(trim(order_status, ' ')) AS status,
        row_number() OVER (
            PARTITION BY order_id
            ORDER BY load_date DESC, customer_id DESC, r.order_date DESC, product DESC,
                r.quantity DESC, r.price DESC, order_status DESC
        ) AS recency
    FROM sent_orders r
),
typed_sales AS (
    SELECT
        sale_id, order_id,
        if(regexp_full_match(r.sale_date, ' *\d{4}-\d\d-\d\d *') AND trim(r.sale_date) >= '0001',
           try_cast(r.sale_date AS DATE), NULL) AS sale_date,
        if(regexp_full_match(r.total_amount, ' *-?\d+(\.\d+)? *'),
           try_cast(r.total_amount AS DECIMAL(18, 2)), NULL) AS total_amount,
        if(regexp_full_match(r.discount, ' *-?\d+(\.\d+)? *'),
           try_cast(r.discount AS DECIMAL(18, 2)), NULL) AS discount,
        if(regexp_full_match(r.tax, ' *-?\d+(\.\d+)? *'),
           try_cast(r.tax AS DECIMAL(18, 2)), NULL) AS tax,
        if(regexp_full_match(r.final_amount, ' *-?\d+(\.\d+)? *'),
           try_cast(r.final_amount AS DECIMAL(18, 2)), NULL) AS final_amount,
        load_date, source_file, r AS raw,
        row_number() OVER (
            PARTITION BY sale_id
            ORDER BY load_date DESC, order_id DESC, r.sale_date DESC, r.total_amount DESC,
                r.discount DESC, r.tax DESC, r.final_amount DESC
        ) AS recency
    FROM sent_sales r
),
latest_customers AS (SELECT * FROM typed_customers WHERE customer_id IS NOT NULL AND recency = 1),
latest_orders AS (SELECT * FROM typed_orders WHERE order_id IS NOT NULL AND recency = 1),
latest_sales AS (SELECT * FROM typed_sales WHERE sale_id IS NOT NULL AND recency = 1),
fact AS (
    SELECT
        s.order_id, sale_id, sale_date, total_amount, discount, tax, final_amount,
        o.customer_id, order_date, product, quantity, price, order_status,
        customer_name, email AS customer_email, country, signup_date
    FROM typed_sales s
    LEFT JOIN typed_orders o ON o.order_id = s.order_id
    LEFT JOIN typed_customers c ON c.customer_id = o.customer_id
)
