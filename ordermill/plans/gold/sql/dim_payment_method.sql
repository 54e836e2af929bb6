-- The payment method dimension.
SELECT DISTINCT payment_method, sha256(payment_method) AS payment_method_sk
FROM silver_orders
WHERE payment_method <> ''
