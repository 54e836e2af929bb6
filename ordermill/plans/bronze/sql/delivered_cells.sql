-- One row per delivered line below a header and order column: its text, and whether that fits the type.
WITH declared AS (
    SELECT unnest(range(17)) AS place,
           unnest(['order_id', 'order_date', 'shipping_date', 'status', 'quantity', 'unit_price', 'payment_method',
                   'customer_id', 'customer_name', 'customer_email', 'customer_city', 'customer_state',
                   'product_id', 'product_name', 'category', 'supplier', 'review']) AS name
), cells AS (
    SELECT file_name, line_no, line, fields IS NULL AS is_broken, place, name,
           nullif(fields[list_position(names, name)], '') AS cell
    FROM {{ delivered_records }}, declared
    WHERE NOT is_header
)
SELECT *,
       CASE WHEN cell IS NULL THEN true
            WHEN name IN ('order_id', 'customer_id', 'product_id')
            THEN regexp_full_match(cell, '-?\d+(\.0)?') AND try_cast(split_part(cell, '.', 1) AS BIGINT) IS NOT NULL
            WHEN name = 'quantity'
            THEN regexp_full_match(cell, '-?\d+(\.0)?') AND try_cast(split_part(cell, '.', 1) AS INT) IS NOT NULL
            WHEN name = 'unit_price'
            THEN regexp_full_match(cell, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            WHEN name IN ('order_date', 'shipping_date')
            THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
                 AND try_cast(cell AS TIMESTAMP) IS NOT NULL
            ELSE true END AS fits
FROM cells
