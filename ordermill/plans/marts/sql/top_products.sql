-- The five best-selling products per category and quarter.
WITH sold AS (
    SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, category, product_id,
           sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS revenue
    FROM silver_orders
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, category,
       row_number() OVER (PARTITION BY year, quarter, category ORDER BY units DESC, product_id)::INT AS position,
       product_id, units, revenue
FROM sold
QUALIFY position <= 5
