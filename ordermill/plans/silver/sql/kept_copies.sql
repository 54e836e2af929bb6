-- The copy that is kept of each order, with its price after filling.
SELECT *, coalesce(unit_price, avg(unit_price) OVER (PARTITION BY product_id)) AS filled_price
FROM {{ ranked_copies }}
WHERE copy_rank = 1
