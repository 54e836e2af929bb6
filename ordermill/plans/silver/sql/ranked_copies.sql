-- Raw rows, ranked among the copies of their order, with the normalised address and the first unmet requirement.
WITH normalised AS (
    SELECT *,
           regexp_replace(regexp_replace(lower(customer_email), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g') AS email
    FROM {{ exported_orders }}
)
SELECT *,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY order_date NULLS FIRST, shipping_date NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                    unit_price NULLS FIRST, coalesce(contains(customer_email, '@'), false) DESC,
                    customer_email NULLS FIRST, customer_name NULLS FIRST, review NULLS FIRST, status NULLS FIRST,
                    payment_method NULLS FIRST, customer_id NULLS FIRST, customer_city NULLS FIRST,
                    customer_state NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, supplier NULLS FIRST
       ) AS copy_rank,
       CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity'
            WHEN order_date IS NULL THEN 'order_date'
            WHEN email IS NULL OR NOT regexp_matches(email, '@[^@]+\.[^@]+') THEN 'email' END AS fault
FROM normalised
