-- Each supplier's figures per year.
SELECT supplier, year(order_date)::INT AS year, count(*) AS orders,
       count(DISTINCT product_id) AS products, count(DISTINCT customer_id) AS customers,
       sum(quantity * unit_price) AS revenue,
       count(*) FILTER (status = 'Cancelado') / count(*) AS cancelled_share,
       count(review) / count(*) AS reviewed_share,
       count(*) FILTER (shipping_date > order_date + INTERVAL 168 HOUR) / nullif(count(shipping_date), 0) AS late_share
FROM silver_orders
GROUP BY ALL
