-- Products and customers with more than one set of attributes.
WITH described AS (
    SELECT 'dim_product' AS table_name, product_id AS natural_id, ['product_name', 'category', 'supplier'] AS names,
           [coalesce(cell, '') FOR cell IN [product_name, category, supplier]] AS cells
    FROM silver_orders
    UNION ALL
    SELECT 'dim_customer', customer_id, ['customer_name', 'customer_email', 'customer_city', 'customer_state'],
           [coalesce(cell, '') FOR cell IN [customer_name, customer_email, customer_city, customer_state]]
    FROM silver_orders
)
SELECT table_name, natural_id, count(DISTINCT cells) AS versions, count(*) AS fact_rows,
       list_where(names, [count(DISTINCT cells[1]) > 1, count(DISTINCT cells[2]) > 1,
                          count(DISTINCT cells[3]) > 1, count(DISTINCT cells[4]) > 1]) AS changed_columns
FROM described
WHERE natural_id IS NOT NULL
GROUP BY table_name, natural_id, names
HAVING versions > 1
