-- Repeated orders and the columns in which their copies disagree.
WITH cells AS (
    SELECT order_id, unnest(range(16)) AS place,
           unnest(['order_date', 'shipping_date', 'status', 'quantity', 'unit_price', 'payment_method',
                   'customer_id', 'customer_name', 'customer_email', 'customer_city', 'customer_state',
                   'product_id', 'product_name', 'category', 'supplier', 'review']) AS name,
           unnest([order_date::TEXT, shipping_date::TEXT, status, quantity::TEXT, (unit_price + 0)::TEXT,
                   payment_method, customer_id::TEXT, customer_name, customer_email, customer_city, customer_state,
                   product_id::TEXT, product_name, category, supplier, review]) AS cell
    FROM raw_orders
), differing AS (
    SELECT order_id, place, name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
), versions AS (
    SELECT *, count(*) AS copies FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, sum(copies)::BIGINT AS copies, count(*) AS versions,
       coalesce((SELECT list(name ORDER BY place) FROM differing d WHERE d.order_id = v.order_id), [])
           AS differing_columns
FROM versions v
GROUP BY order_id
HAVING sum(copies) > 1
