-- Prices far from their product's median.
WITH priced AS (
    SELECT order_id, product_id, unit_price, median(unit_price) OVER (PARTITION BY product_id) AS median_price
    FROM silver_orders
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
)
SELECT *, unit_price / median_price AS ratio
FROM priced
WHERE median_price > 0 AND (unit_price > 3 * median_price OR unit_price < median_price / 3)
