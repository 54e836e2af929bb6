-- The prices of the kept copies, per product.
SELECT product_id, count(unit_price) AS priced_rows, count(*) - count(unit_price) AS missing_rows,
       avg(unit_price) AS mean_price, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM {{ kept_copies }}
GROUP BY product_id
