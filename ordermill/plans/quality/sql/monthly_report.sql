-- The suite on each month of the raw orders.
WITH checked AS (SELECT *, date_trunc('month', order_date)::DATE AS part, true AS is_order FROM {{ exported_orders }})
SELECT part AS order_month, * EXCLUDE (part) FROM {{ suite_report }}
