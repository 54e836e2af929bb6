-- The fact table.
SELECT order_id,
       sha256(strftime(order_date, '%Y-%m-%d')) AS order_date_sk,
       sha256(strftime(shipping_date, '%Y-%m-%d')) AS shipping_date_sk,
       sha256(customer_id::TEXT) AS customer_sk,
       sha256(product_id::TEXT) AS product_sk,
       sha256(nullif(payment_method, '')) AS payment_method_sk,
       sha256(nullif(status, '')) AS order_status_sk,
       quantity, unit_price, quantity * unit_price AS total_amount
FROM silver_orders
