-- Fault counts in 24-hour windows that start every six hours.
SELECT time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(hours_earlier) AS window_start, count(*) AS updates,
       count(*) - count(unit_price) AS null_prices, count(*) FILTER (unit_price < 0.01) AS bad_prices,
       count(*) FILTER (quantity IS NULL OR quantity < 1) AS bad_quantities, count(shipping_date) AS shipped,
       count(shipping_date) FILTER (order_date IS NULL OR order_date >= shipping_date) AS bad_dates,
       bad_prices * 100 > count(unit_price) * 5 OR bad_dates * 100 > shipped * 2 AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_earlier FROM (SELECT DISTINCT * FROM order_updates))
GROUP BY window_start
