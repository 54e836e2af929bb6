-- The missing runs of order numbers.
SELECT order_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - 1 - order_id AS missing_ids
FROM (SELECT order_id, lead(order_id) OVER (ORDER BY order_id) AS next_id FROM raw_orders WHERE order_id IS NOT NULL)
WHERE next_id - 1 > order_id
