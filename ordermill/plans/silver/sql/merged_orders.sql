-- The stored orders after the whole change feed.
WITH latest AS (
    SELECT * EXCLUDE (update_id, changed_at)
    FROM {{ cleaned_updates }}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM silver_orders ANTI JOIN latest USING (order_id)
