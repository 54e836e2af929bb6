-- The sizes of the silver table and the star after a complete run on the raw export.
WITH silver_orders AS {{ cleaned_orders }}
SELECT 'clean_orders' AS table_name, count(*) AS row_count FROM silver_orders
UNION ALL
SELECT table_name, row_count FROM {{ star_key_counts }}
