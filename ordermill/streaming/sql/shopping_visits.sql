-- Runs of a customer's orders at most half an hour apart.
WITH marked AS (
    SELECT *,
           coalesce(order_epoch - lag(order_epoch) OVER (PARTITION BY customer_id ORDER BY order_epoch) > 1800, true)
               AS is_start
    FROM source_orders
    WHERE customer_id IS NOT NULL AND order_epoch IS NOT NULL
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY customer_id ORDER BY order_epoch) AS visit FROM marked
)
SELECT customer_id, make_timestamp(min(order_epoch) * 1000000) AS session_start,
       make_timestamp(max(order_epoch) * 1000000) AS session_end, count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY customer_id, visit
