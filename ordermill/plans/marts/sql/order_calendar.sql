-- Every day from the first to the last order.
SELECT unnest(generate_series(min(order_date::DATE), max(order_date::DATE), INTERVAL 1 DAY))::DATE AS day
FROM silver_orders
