-- Orders within ten minutes of the same customer's previous equal one.
SELECT order_id, lag(order_id) OVER purchase AS previous_order_id, customer_id, product_id,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER purchase)) / 1e6 AS gap_seconds
FROM silver_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
WINDOW purchase AS (PARTITION BY customer_id, product_id, quantity ORDER BY order_date, order_id)
QUALIFY gap_seconds <= 600
