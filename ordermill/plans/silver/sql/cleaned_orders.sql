-- The cleaned orders, as read back from the silver files.
SELECT order_id,
       least(order_date, shipping_date) AS order_date,
       CASE WHEN shipping_date IS NOT NULL THEN greatest(order_date, shipping_date) END AS shipping_date,
       status, quantity, filled_price AS unit_price, payment_method,
       customer_id, nullif(trim(customer_name, ' '), '') AS customer_name, email AS customer_email,
       customer_city, customer_state, product_id, product_name, category, supplier, review
FROM {{ kept_copies }}
WHERE fault IS NULL
