-- The raw orders after a trip through CSV: empty text has become null.
SELECT order_id, order_date, shipping_date, nullif(status, '') AS status, quantity, unit_price,
       nullif(payment_method, '') AS payment_method,
       customer_id, nullif(customer_name, '') AS customer_name, nullif(customer_email, '') AS customer_email,
       nullif(customer_city, '') AS customer_city, nullif(customer_state, '') AS customer_state,
       product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       nullif(supplier, '') AS supplier, nullif(review, '') AS review
FROM raw_orders
