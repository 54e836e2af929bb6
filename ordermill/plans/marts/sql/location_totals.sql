-- Revenue by the current location of each customer.
WITH latest AS (
    SELECT customer_id, customer_state AS state, customer_city AS city
    FROM silver_orders
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level, state, city,
       count(*) AS orders, count(DISTINCT o.customer_id) AS customers, sum(quantity * unit_price) AS revenue
FROM silver_orders o
LEFT JOIN latest ON latest.customer_id = o.customer_id
GROUP BY ROLLUP (state, city)
