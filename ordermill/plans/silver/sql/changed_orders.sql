-- The orders that the change feed inserts or alters.
WITH compared AS (
    SELECT n.order_id, o.order_id IS NULL AS is_new, o.status AS old_status, n.status AS new_status,
           list_where(
               ['order_date', 'shipping_date', 'status', 'quantity', 'unit_price', 'payment_method',
                'customer_id', 'customer_name', 'customer_email', 'customer_city', 'customer_state',
                'product_id', 'product_name', 'category', 'supplier', 'review'],
               [n.order_date IS DISTINCT FROM o.order_date, n.shipping_date IS DISTINCT FROM o.shipping_date,
                n.status IS DISTINCT FROM o.status, n.quantity IS DISTINCT FROM o.quantity,
                coalesce(abs(n.unit_price - o.unit_price) >= 1e-6, n.unit_price IS DISTINCT FROM o.unit_price),
                n.payment_method IS DISTINCT FROM o.payment_method, n.customer_id IS DISTINCT FROM o.customer_id,
                n.customer_name IS DISTINCT FROM o.customer_name, n.customer_email IS DISTINCT FROM o.customer_email,
                n.customer_city IS DISTINCT FROM o.customer_city, n.customer_state IS DISTINCT FROM o.customer_state,
                n.product_id IS DISTINCT FROM o.product_id, n.product_name IS DISTINCT FROM o.product_name,
                n.category IS DISTINCT FROM o.category, n.supplier IS DISTINCT FROM o.supplier,
                n.review IS DISTINCT FROM o.review]
           ) AS differing
    FROM {{ merged_orders }} n
    LEFT JOIN silver_orders o ON o.order_id = n.order_id
)
SELECT order_id, if(is_new, 'insert', 'update') AS change_type, if(is_new, [], differing) AS changed_columns,
       old_status, new_status
FROM compared
WHERE is_new OR len(differing) > 0
