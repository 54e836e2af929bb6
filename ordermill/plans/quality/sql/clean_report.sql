-- The suite on the cleaned orders.
WITH checked AS (
    SELECT *, 'clean' AS part, true AS is_order FROM {{ cleaned_orders }}
    UNION ALL BY NAME
    SELECT 'clean' AS part, false AS is_order
)
SELECT * EXCLUDE (part) FROM {{ suite_report }}
