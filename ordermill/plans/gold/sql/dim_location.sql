-- The location dimension.
SELECT DISTINCT customer_city AS city, customer_state AS state,
       sha256(customer_city || '|' || customer_state) AS location_sk
FROM silver_orders
WHERE customer_city <> '' AND customer_state <> ''
