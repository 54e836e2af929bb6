-- The accepted lines of all delivered files, cleaned together, with their origin and their extra fields.
WITH raw_orders AS (
    SELECT * FROM {{ accepted_lines }}
), kept AS (
    SELECT order_id, file_name, line_no
    FROM raw_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date NULLS FIRST, shipping_date NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                 unit_price NULLS FIRST, coalesce(contains(customer_email, '@'), false) DESC,
                 customer_email NULLS FIRST, customer_name NULLS FIRST, review NULLS FIRST, status NULLS FIRST,
                 payment_method NULLS FIRST, customer_id NULLS FIRST, customer_city NULLS FIRST,
                 customer_state NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, supplier NULLS FIRST,
                 file_name, line_no
    )
), known AS (
    SELECT list(DISTINCT name) AS columns FROM {{ delivered_cells }}
)
SELECT c.*, k.file_name, k.line_no,
       list_sort([name || '=' || fields[list_position(names, name)] FOR name IN list_distinct(names)
                  IF name != '' AND NOT list_contains(columns, name) AND fields[list_position(names, name)] != ''])
           AS extras
FROM {{ cleaned_orders }} c
JOIN kept k ON k.order_id IS NOT DISTINCT FROM c.order_id
JOIN {{ delivered_records }} r ON (r.file_name, r.line_no) = (k.file_name, k.line_no), known
