-- Steps between neighbouring updates of an order.
WITH steps AS (
    SELECT *, lag(status) OVER history AS from_status, lag(changed_at) OVER history AS changed_before,
           lag(received_at) OVER history AS received_before
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg((epoch_us(changed_at) - epoch_us(changed_before)) / 3.6e9) AS mean_hours,
       count(*) FILTER (received_at < received_before) AS out_of_order
FROM steps
WHERE changed_before IS NOT NULL
GROUP BY ALL
