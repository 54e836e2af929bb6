-- The delivered lines that load, with their typed values.
WITH accepted AS (
    SELECT file_name, line_no, list(cell ORDER BY place) AS cells
    FROM {{ delivered_cells }}
    GROUP BY file_name, line_no
    HAVING bool_and(fits AND NOT is_broken)
)
SELECT file_name, line_no,
       try_cast(split_part(cells[1], '.', 1) AS BIGINT) AS order_id,
       cells[2]::TIMESTAMP AS order_date, cells[3]::TIMESTAMP AS shipping_date, cells[4] AS status,
       try_cast(split_part(cells[5], '.', 1) AS INT) AS quantity,
       cells[6]::DOUBLE AS unit_price, cells[7] AS payment_method,
       try_cast(split_part(cells[8], '.', 1) AS BIGINT) AS customer_id,
       cells[9] AS customer_name, cells[10] AS customer_email, cells[11] AS customer_city, cells[12] AS customer_state,
       try_cast(split_part(cells[13], '.', 1) AS BIGINT) AS product_id,
       cells[14] AS product_name, cells[15] AS category, cells[16] AS supplier, cells[17] AS review
FROM accepted
