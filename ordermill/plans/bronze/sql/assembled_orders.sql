-- Source orders joined to their account and product.
SELECT o.order_id,
       make_timestamp(o.order_epoch * 1000000) AS order_date,
       CASE WHEN o.status IS DISTINCT FROM 'Cancelado'
            THEN make_timestamp((o.order_epoch + o.shipping_days::BIGINT * 86400) * 1000000) END AS shipping_date,
       o.status, o.quantity, p.unit_price, o.payment_method,
       o.customer_id, c.customer_name, c.customer_email, c.customer_city, c.customer_state,
       o.product_id, p.product_name, p.category, p.supplier,
       CASE WHEN o.status IS DISTINCT FROM 'Cancelado' THEN o.review END AS review
FROM source_orders o
JOIN customer_accounts c ON c.customer_id = o.customer_id
JOIN product_catalog p ON p.product_id = o.product_id
