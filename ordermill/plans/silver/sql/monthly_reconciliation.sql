-- Rows and money per month, before and after cleaning.
WITH raw AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n, sum(quantity * unit_price) AS amount
    FROM raw_orders
    GROUP BY ALL
), fact AS (
    SELECT date_trunc('month', least(order_date, shipping_date))::DATE AS order_month, count(*) AS n,
           sum(quantity * filled_price) AS amount, sum(quantity * filled_price) FILTER (unit_price IS NULL) AS imputed
    FROM {{ kept_copies }}
    WHERE fault IS NULL
    GROUP BY ALL
)
SELECT coalesce(raw.order_month, fact.order_month) AS order_month,
       coalesce(raw.n, 0) AS raw_rows, coalesce(fact.n, 0) AS fact_rows,
       coalesce(raw.amount, 0) AS raw_amount, coalesce(fact.amount, 0) AS fact_amount,
       coalesce(fact.imputed, 0) AS imputed_amount
FROM raw
FULL JOIN fact ON raw.order_month IS NOT DISTINCT FROM fact.order_month
