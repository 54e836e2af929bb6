-- What a loaded export holds in each month.
WITH loaded AS (
    SELECT *, concat(status, payment_method, customer_name, customer_email, customer_city, customer_state,
                     product_name, category, supplier, review) AS texts
    FROM raw_orders
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       count(*) FILTER (regexp_matches(texts, '[\r\n]')) AS multi_line_rows,
       sum(length(texts))::BIGINT AS characters, coalesce(sum(quantity), 0)::BIGINT AS units
FROM loaded
GROUP BY ALL
