-- The customer dimension.
SELECT customer_id, customer_name, customer_email, sha256(customer_id::TEXT) AS customer_sk,
       sha256(concat_ws('|', city, state)) AS location_sk
FROM (
    SELECT DISTINCT customer_id, nullif(customer_name, '') AS customer_name,
           nullif(customer_email, '') AS customer_email,
           nullif(customer_city, '') AS city, nullif(customer_state, '') AS state
    FROM silver_orders
    WHERE customer_id IS NOT NULL
)
