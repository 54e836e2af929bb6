-- The date dimension.
SELECT full_date, day(full_date)::INT AS day, month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year, dayname(full_date) AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend, sha256(strftime(full_date, '%Y-%m-%d')) AS date_sk
FROM (SELECT order_date::DATE AS full_date FROM silver_orders UNION SELECT shipping_date::DATE FROM silver_orders)
WHERE full_date IS NOT NULL
