-- The sizes of the dimensions before and after the cleaned export joins the stored orders.
WITH combined AS (
    SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM {{ cleaned_orders }}
), extended AS (
    WITH silver_orders AS (SELECT * FROM combined)
    SELECT * FROM {{ star_key_counts }}
)
SELECT table_name, stored.row_count AS rows_before, extended.row_count - stored.row_count AS rows_added,
       extended.row_count AS rows_after
FROM {{ star_key_counts }} stored
JOIN extended USING (table_name)
WHERE table_name <> 'fact_order'
