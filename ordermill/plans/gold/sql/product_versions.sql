-- Runs of a product's orders that carry the same name, category and supplier.
WITH marked AS (
    SELECT *, [product_name, category, supplier] IS DISTINCT FROM lag([product_name, category, supplier])
                  OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS starts
    FROM silver_orders
    WHERE product_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY order_date, order_id)::INT AS version
    FROM marked
)
SELECT product_id, version, product_name, category, supplier, min(order_date) AS valid_from,
       lead(min(order_date)) OVER in_turn AS valid_to,
       lead(version) OVER in_turn IS NULL AS is_current,
       count(*) AS orders
FROM numbered
GROUP BY product_id, version, product_name, category, supplier
WINDOW in_turn AS (PARTITION BY product_id ORDER BY version)
