-- Each order's place in its customer's history.
SELECT order_id, customer_id, row_number() OVER history AS order_number,
       (order_date::DATE - lag(order_date::DATE) OVER history)::INT AS days_since_previous,
       sum(quantity) OVER history::BIGINT AS units_so_far,
       count(*) OVER (
           PARTITION BY customer_id ORDER BY order_date
           RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS orders_prior_30d,
       CASE WHEN product_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_date, order_id) = 1
       END AS first_of_product
FROM silver_orders
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
