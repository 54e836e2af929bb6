-- The current state of each order.
SELECT order_id, update_id, changed_at, status, shipping_date, quantity, unit_price, first_changed_at, updates
FROM {{ latest_updates }}
