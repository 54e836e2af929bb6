-- Recency, orders and cents of each customer.
SELECT customer_id,
       ((SELECT max(order_date)::DATE FROM silver_orders) - max(order_date)::DATE)::INT AS recency_days,
       count(*) AS orders,
       sum(coalesce(floor(quantity * unit_price * 100 + 0.5)::BIGINT, 0))::BIGINT AS value_cents
FROM silver_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
