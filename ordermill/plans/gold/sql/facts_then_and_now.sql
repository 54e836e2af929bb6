-- Each order with the versions of its customer and product that count it, and their past and current attributes.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS of_customer,
           row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS of_product
    FROM silver_orders
), customers AS (
    SELECT *, sum(orders) OVER (PARTITION BY customer_id ORDER BY version) AS through,
           first(customer_state) OVER (PARTITION BY customer_id ORDER BY version DESC) AS state_now
    FROM {{ customer_versions }}
), products AS (
    SELECT *, sum(orders) OVER (PARTITION BY product_id ORDER BY version) AS through,
           first(category) OVER (PARTITION BY product_id ORDER BY version DESC) AS category_now
    FROM {{ product_versions }}
)
SELECT order_id, c.version AS customer_version, sha256(c.customer_id || '|' || c.version) AS customer_version_sk,
       p.version AS product_version, sha256(p.product_id || '|' || p.version) AS product_version_sk,
       c.customer_state AS state_then, state_now, p.category AS category_then, category_now,
       quantity * unit_price AS total_amount
FROM numbered o
LEFT JOIN customers c ON c.customer_id = o.customer_id AND of_customer BETWEEN c.through - c.orders + 1 AND c.through
LEFT JOIN products p ON p.product_id = o.product_id AND of_product BETWEEN p.through - p.orders + 1 AND p.through
