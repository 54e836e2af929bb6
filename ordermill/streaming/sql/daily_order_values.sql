-- Orders and revenue per day and status, by each order's latest update.
SELECT order_date::DATE AS order_day, status, count(*) AS orders, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price) AS revenue
FROM {{ latest_updates }}
WHERE order_date IS NOT NULL AND quantity >= 1
GROUP BY ALL
