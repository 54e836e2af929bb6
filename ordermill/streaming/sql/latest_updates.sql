-- The latest update of each order, uncleaned.
SELECT *, min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at,
       count(*) OVER (PARTITION BY order_id) AS updates
FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
