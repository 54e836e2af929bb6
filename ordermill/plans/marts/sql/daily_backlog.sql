-- The open orders of every supplier on every day.
WITH live AS (
    SELECT * FROM silver_orders WHERE status IS DISTINCT FROM 'Cancelado'
)
SELECT s.supplier, d.day AS backlog_day, count(o.order_id) AS open_orders,
       coalesce(sum(o.quantity), 0)::BIGINT AS open_units,
       count(*) FILTER (d.day - o.order_date::DATE > 7) AS overdue_orders
FROM (SELECT DISTINCT supplier FROM live) s
JOIN {{ order_calendar }} d ON true
LEFT JOIN live o ON o.supplier IS NOT DISTINCT FROM s.supplier
                AND o.order_date::DATE <= d.day AND coalesce(o.shipping_date::DATE, 'infinity') > d.day
GROUP BY ALL
