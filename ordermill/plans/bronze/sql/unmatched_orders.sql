-- Source orders whose customer or product is unknown.
SELECT o.order_id, o.customer_id, o.product_id,
       c.customer_id IS NULL AS customer_missing,
       p.product_id IS NULL AS product_missing
FROM source_orders o
LEFT JOIN customer_accounts c ON c.customer_id = o.customer_id
LEFT JOIN product_catalog p ON p.product_id = o.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
