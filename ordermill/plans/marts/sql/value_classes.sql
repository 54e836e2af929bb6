-- Customers ranked by value, with their ABC class.
WITH ranked AS (
    SELECT customer_id, value_cents, row_number() OVER ranking AS position,
           sum(value_cents) OVER ranking AS through, sum(value_cents) OVER () AS total
    FROM {{ customer_values }}
    WHERE value_cents > 0
    WINDOW ranking AS (ORDER BY value_cents DESC, customer_id)
)
SELECT customer_id, value_cents, position, through / total AS cumulative_share,
       CASE WHEN (through - value_cents) * 100 < total * 80 THEN 'A'
            WHEN (through - value_cents) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
