-- Gap-free daily revenue per category.
WITH daily AS (
    SELECT c.category, d.day AS order_day, count(o.order_id) AS orders,
           coalesce(sum(o.quantity * o.unit_price), 0) AS revenue
    FROM (SELECT DISTINCT category FROM silver_orders) c
    JOIN {{ order_calendar }} d ON true
    LEFT JOIN silver_orders o ON o.category IS NOT DISTINCT FROM c.category AND o.order_date::DATE = d.day
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY order_day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY category, year(order_day) ORDER BY order_day) AS revenue_ytd
FROM daily
