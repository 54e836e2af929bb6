-- The two tolerance checks on each day's delivery of updates.
SELECT received_at::DATE AS received_day, count(*) AS updates,
       count(unit_price) AS priced, count(*) FILTER (unit_price < 0.01) AS bad_prices,
       count(shipping_date) AS shipped,
       count(shipping_date) FILTER (order_date IS NULL OR order_date >= shipping_date) AS bad_dates,
       bad_prices * 100 <= priced * 5 AND bad_dates * 100 <= shipped * 2 AS released
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY received_day
