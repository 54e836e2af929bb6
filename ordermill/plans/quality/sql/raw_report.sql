-- The suite on the raw orders.
WITH checked AS (
    SELECT *, 'raw' AS part, true AS is_order FROM {{ exported_orders }}
    UNION ALL BY NAME
    SELECT 'raw' AS part, false AS is_order
)
SELECT * EXCLUDE (part) FROM {{ suite_report }}
