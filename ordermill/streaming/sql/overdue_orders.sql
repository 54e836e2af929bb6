-- Open orders that fell due before the last arrival.
WITH waiting AS (
    SELECT order_id, customer_id, supplier, order_date + INTERVAL 168 HOUR AS due_at,
           (SELECT max(received_at) FROM order_updates) AS clock
    FROM {{ latest_updates }}
    WHERE shipping_date IS NULL AND status IS DISTINCT FROM 'Cancelado'
)
SELECT * EXCLUDE (clock), (epoch_us(clock) - epoch_us(due_at)) / 3.6e9 AS overdue_hours
FROM waiting
WHERE due_at < clock
