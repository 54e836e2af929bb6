-- The last complete location of each source order's customer at the order's time.
SELECT o.order_id, o.customer_id, h.customer_city AS city, h.customer_state AS state, h.order_date AS seen_at
FROM source_orders o
LEFT JOIN (SELECT * FROM silver_orders WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL) h
       ON h.customer_id = o.customer_id AND h.order_date <= make_timestamp(o.order_epoch * 1000000)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY h.order_date DESC, h.order_id DESC) = 1
