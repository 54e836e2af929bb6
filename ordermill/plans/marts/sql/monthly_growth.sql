-- Monthly revenue per category against earlier months and all categories.
WITH monthly AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
           sum(quantity * unit_price) AS revenue
    FROM silver_orders
    GROUP BY ALL
)
SELECT m.*, m.revenue / nullif(p.revenue, 0) AS month_ratio, m.revenue / nullif(y.revenue, 0) AS year_ratio,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.order_month), 0) AS share
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category IS NOT DISTINCT FROM m.category AND y.order_month = m.order_month - INTERVAL 1 YEAR
