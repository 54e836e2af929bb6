-- Usable addresses with several spellings or several customers.
SELECT email, count(DISTINCT customer_email) AS spellings, count(DISTINCT customer_id) AS customers,
       count(*) AS row_count
FROM {{ ranked_copies }}
WHERE regexp_matches(email, '@[^@]+\.[^@]+')
GROUP BY email
HAVING spellings > 1 OR customers > 1
