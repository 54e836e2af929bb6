-- The whole table as it stood at the opening and closing of each day, summed up for the months that the day touches.
WITH images AS (
    SELECT order_id, changed_at, update_id, arrived, order_date, quantity, unit_price
    FROM {{ cleaned_updates }}
    JOIN (SELECT DISTINCT update_id, received_at::DATE AS arrived FROM order_updates) USING (update_id)
    UNION ALL BY NAME
    SELECT order_id, order_date, quantity, unit_price FROM silver_orders
), moments AS (
    SELECT DISTINCT arrived AS received_day, unnest([0, 1]) AS days_back FROM images WHERE arrived IS NOT NULL
), states AS (
    SELECT *
    FROM moments JOIN images ON arrived IS NULL OR arrived <= received_day - days_back
    QUALIFY 1 = row_number() OVER (
        PARTITION BY received_day, days_back, order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    )
), marked AS (
    SELECT *, bool_or(arrived = received_day) OVER (PARTITION BY received_day, order_id) AS is_touched FROM states
)
SELECT received_day, date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_id) FILTER (is_touched) AS touched_orders,
       count(*) FILTER (days_back = 1) AS orders_before, count(*) FILTER (days_back = 0) AS orders_after,
       coalesce(sum(quantity * unit_price) FILTER (days_back = 1), 0) AS revenue_before,
       coalesce(sum(quantity * unit_price) FILTER (days_back = 0), 0) AS revenue_after
FROM marked
GROUP BY ALL
HAVING touched_orders > 0
