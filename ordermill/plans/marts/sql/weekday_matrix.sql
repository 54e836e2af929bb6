-- Weekday of ordering against weekday of shipping.
WITH pairs AS (
    SELECT dayname(order_date) AS order_weekday, dayname(shipping_date) AS shipping_weekday,
           isodow(order_date) >= 6 AS ordered_on_weekend, count(*) AS orders,
           avg(shipping_date::DATE - order_date::DATE) AS mean_days
    FROM silver_orders
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_days), orders / sum(orders) OVER (PARTITION BY order_weekday) AS share, mean_days FROM pairs
