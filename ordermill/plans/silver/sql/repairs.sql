-- The repairs that each cleaned order got.
WITH flags AS (
    SELECT order_id,
           customer_name IS DISTINCT FROM trim(customer_name, ' ') AS name_trimmed,
           unit_price IS NULL AND filled_price IS NOT NULL AS price_filled,
           coalesce(order_date > shipping_date, false) AS dates_swapped,
           customer_email <> email AS email_changed,
           customer_email AS raw_email,
           email AS customer_email
    FROM {{ kept_copies }}
    WHERE fault IS NULL
)
SELECT * FROM flags WHERE name_trimmed OR price_filled OR dates_swapped OR email_changed
