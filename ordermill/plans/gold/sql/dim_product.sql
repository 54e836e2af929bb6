-- The product dimension.
SELECT DISTINCT product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       nullif(supplier, '') AS supplier, sha256(product_id::TEXT) AS product_sk
FROM silver_orders
WHERE product_id IS NOT NULL
