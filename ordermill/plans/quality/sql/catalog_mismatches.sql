-- Product attributes on raw orders that differ from the catalogue.
WITH compared AS (
    SELECT product_id, o.order_date, unnest(['product_name', 'category', 'supplier']) AS column_name,
           unnest([o.product_name, o.category, o.supplier]) AS order_value,
           unnest([p.product_name, p.category, p.supplier]) AS catalog_value
    FROM raw_orders o
    JOIN product_catalog p USING (product_id)
)
SELECT product_id, column_name, order_value, catalog_value, count(*) AS row_count, max(order_date) AS last_seen
FROM compared
WHERE order_value IS DISTINCT FROM catalog_value
GROUP BY ALL
