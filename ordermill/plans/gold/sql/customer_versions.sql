-- Each customer's attributes with their validity periods.
WITH marked AS (
    SELECT *,
           [customer_name, customer_email, customer_city, customer_state] IS DISTINCT FROM
               lag([customer_name, customer_email, customer_city, customer_state])
               OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS is_start
    FROM silver_orders
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)::INT AS version
    FROM marked
), versions AS (
    SELECT customer_id, version, customer_name, customer_email, customer_city, customer_state,
           min(order_date) AS valid_from, count(*) AS orders
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (orders), lead(valid_from) OVER history AS valid_to,
       lead(version) OVER history IS NULL AS is_current, orders
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY version)
