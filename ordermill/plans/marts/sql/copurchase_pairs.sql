-- Pairs of products with at least three common buyers.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM {{ purchased_products }}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both,
       a.buyers AS customers_a, b.buyers AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a
JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 3
