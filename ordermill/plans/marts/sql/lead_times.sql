-- Exact percentiles of the hours to shipping.
WITH shipped AS (
    SELECT customer_state, date_trunc('month', order_date)::DATE AS order_month,
           list_sort(list((epoch_us(shipping_date) - epoch_us(order_date)) / 3.6e9)) AS hours
    FROM silver_orders
    WHERE shipping_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, order_month, len(hours) AS shipped, list_avg(hours) AS mean_hours,
       hours[(len(hours) * 50 + 99) // 100] AS p50_hours, hours[(len(hours) * 90 + 99) // 100] AS p90_hours,
       hours[(len(hours) * 99 + 99) // 100] AS p99_hours, len([h FOR h IN hours IF h > 168]) AS late_orders
FROM shipped
