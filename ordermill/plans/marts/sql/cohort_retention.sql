-- Activity of each first-order month's customers in later months.
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM silver_orders
    WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(quantity * unit_price) AS revenue
FROM dated
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
