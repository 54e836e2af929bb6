-- Each usable update once, repaired and priced from the stored orders.
WITH normalised AS (
    SELECT DISTINCT *,
           regexp_replace(regexp_replace(lower(customer_email), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g') AS email
    FROM order_updates
), prices AS (
    SELECT product_id, avg(unit_price) AS mean_price FROM silver_orders GROUP BY product_id
)
SELECT update_id, changed_at, order_id,
       least(order_date, shipping_date) AS order_date,
       CASE WHEN shipping_date IS NOT NULL THEN greatest(order_date, shipping_date) END AS shipping_date,
       status, quantity, coalesce(unit_price, mean_price) AS unit_price, payment_method,
       customer_id, trim(customer_name, ' ') AS customer_name, email AS customer_email,
       customer_city, customer_state, u.product_id, product_name, category, supplier, review
FROM normalised u
LEFT JOIN prices p ON p.product_id IS NOT DISTINCT FROM u.product_id
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1 AND regexp_matches(email, '@[^@]+\.[^@]+')
