-- What each customer has ever bought.
SELECT DISTINCT customer_id, product_id FROM silver_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
