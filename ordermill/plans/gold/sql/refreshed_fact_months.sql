-- The facts per month after the change feed, and whether the feed touched the month.
WITH merged AS {{ merged_orders }}, touched AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month
    FROM (SELECT order_id, order_date FROM silver_orders UNION ALL SELECT order_id, order_date FROM merged)
    WHERE order_id IN (SELECT order_id FROM {{ cleaned_updates }})
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS fact_rows,
           sum(quantity * unit_price) AS total_amount
    FROM merged
    GROUP BY ALL
)
SELECT *, order_month IN (SELECT order_month FROM touched) AS rewritten FROM months
