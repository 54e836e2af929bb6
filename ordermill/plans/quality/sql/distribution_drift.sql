-- The population stability index of each raw month against the stored orders.
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, column_name, value, count(*) AS n, 0 AS usually
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, payment_method, customer_state, category))
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT column_name, value, 0 AS n, count(*) AS usually
    FROM silver_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, payment_method, customer_state, category))
    GROUP BY ALL
), sides AS (
    SELECT order_month, column_name, value, sum(n)::DOUBLE AS n, sum(usually)::DOUBLE AS usually
    FROM (SELECT * FROM monthly UNION ALL SELECT * FROM (SELECT DISTINCT order_month FROM monthly), history)
    GROUP BY ALL
), shares AS (
    SELECT *, (n + 0.5) / sum(n + 0.5) OVER compared AS p, (usually + 0.5) / sum(usually + 0.5) OVER compared AS q
    FROM sides
    WINDOW compared AS (PARTITION BY order_month, column_name)
)
SELECT order_month, column_name, sum(n)::BIGINT AS row_count, count(*) FILTER (usually = 0) AS new_values,
       sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
