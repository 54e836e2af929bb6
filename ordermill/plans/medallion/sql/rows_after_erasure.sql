-- The personal columns of bronze, silver and the customer dimension once expired customers are erased.
WITH stored AS (
    SELECT 'raw_orders' AS table_name, * FROM raw_orders UNION ALL SELECT 'silver_orders', * FROM silver_orders
), judged AS (
    SELECT *, customer_id IS NOT NULL AND NOT coalesce(
        max(order_date::DATE) OVER (PARTITION BY customer_id) > max(order_date::DATE) OVER () - 180, false
    ) AS erased
    FROM stored
), changed AS (
    SELECT table_name, order_id, customer_id, if(erased, NULL, nullif(customer_name, '')) AS customer_name,
           if(erased, 'erased@erased.invalid', nullif(customer_email, '')) AS customer_email,
           if(erased, NULL, nullif(review, '')) AS review, erased,
           nullif(customer_city, '') AS city, nullif(customer_state, '') AS state
    FROM judged
), members AS (
    SELECT DISTINCT * REPLACE ('dim_customer' AS table_name, NULL AS order_id, NULL AS review)
    FROM changed
    WHERE changed.table_name = 'silver_orders' AND customer_id IS NOT NULL
)
SELECT * EXCLUDE (city, state) FROM (FROM changed UNION ALL FROM members)
