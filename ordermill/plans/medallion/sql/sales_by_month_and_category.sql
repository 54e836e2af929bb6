-- Monthly revenue by category of the cleaned export.
WITH facts AS (
    SELECT order_date, quantity * unit_price AS amount,
           CASE WHEN product_id IS NOT NULL THEN min(category) OVER (PARTITION BY product_id) END AS category
    FROM {{ cleaned_orders }}
)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, monthname(order_date) AS month_name, category,
       count(*) AS orders, sum(amount) AS revenue, avg(amount) AS average_ticket
FROM facts
GROUP BY ALL
