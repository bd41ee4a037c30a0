WITH accounts AS (
    SELECT customer_id, trim(customer_name, ' ') AS who, upper(replace(trim(country, ' '), 'ß', 'SS')) AS land
    FROM latest_customers
    WHERE who <> '' AND land <> ''
),
pairs AS (
    -- With the shared start cut off, one edit explains the rest if dropping a first character does.
    SELECT a.customer_id, b.customer_id AS match_id, a.who AS x, b.who AS y,
        coalesce(list_position([a.who[i] = b.who[i] FOR i IN range(1, length(a.who) + 2)], false), 1) AS differs_at
    FROM accounts a
    JOIN accounts b ON a.land = b.land AND a.customer_id <> b.customer_id AND abs(length(a.who) - length(b.who)) <= 1
    WHERE a.who[1] = b.who[1] OR a.who[-1] = b.who[-1] OR length(a.who) = 1
)
SELECT customer_id, count(*) AS match_count, count(*) FILTER (x = y) AS same_name_count, min(match_id) AS first_match_id
FROM pairs
WHERE x[differs_at + 1:] = y[differs_at + 1:]
   OR x[differs_at + 1:] = y[differs_at:]
   OR x[differs_at:] = y[differs_at + 1:]
GROUP BY ALL
