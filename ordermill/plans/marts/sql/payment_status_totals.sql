-- Orders by year, payment method and status, with every subtotal.
SELECT grouping(year, payment_method, status)::INT AS rolled_up, year, payment_method, status,
       count(*) AS orders, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers,
       sum(quantity * unit_price) AS revenue
FROM (SELECT *, year(order_date)::INT AS year FROM silver_orders)
GROUP BY CUBE (year, payment_method, status)
HAVING count(*) > 0
