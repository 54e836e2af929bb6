-- Orders dropped only for their address, with the first usable one: their own mended, or their account's.
WITH lost AS (SELECT * FROM {{ kept_copies }} WHERE fault = 'email'),
offers AS (
    SELECT order_id, customer_id, customer_email AS raw_email,
           replace(lower(customer_email), ' at ', '@') AS offer, 'order' AS recovered_from
    FROM lost
    UNION ALL
    SELECT order_id, customer_id, lost.customer_email, lower(account.customer_email), 'account'
    FROM lost JOIN customer_accounts AS account USING (customer_id)
)
SELECT order_id, customer_id, raw_email,
       regexp_replace(regexp_replace(offer, '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g') AS recovered_email,
       recovered_from
FROM offers
WHERE regexp_matches(recovered_email, '@[^@]+\.[^@]+')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recovered_from = 'account') = 1
