-- Nulls, orphans and ambiguous targets of every foreign key.
WITH uses AS (
    SELECT key_name, key FROM {{ fact_order }}
    UNPIVOT INCLUDE NULLS (
        key FOR key_name IN (order_date_sk, shipping_date_sk, customer_sk, product_sk,
                             payment_method_sk, order_status_sk)
    )
    UNION ALL SELECT 'location_sk', location_sk FROM {{ dim_customer }}
), targets AS (
    SELECT unnest(['order_date_sk', 'shipping_date_sk']) AS key_name, date_sk AS key FROM {{ dim_date }}
    UNION ALL SELECT 'customer_sk', customer_sk FROM {{ dim_customer }}
    UNION ALL SELECT 'product_sk', product_sk FROM {{ dim_product }}
    UNION ALL SELECT 'payment_method_sk', payment_method_sk FROM {{ dim_payment_method }}
    UNION ALL SELECT 'order_status_sk', order_status_sk FROM {{ dim_order_status }}
    UNION ALL SELECT 'location_sk', location_sk FROM {{ dim_location }}
), key_names AS (
    SELECT unnest(['order_date_sk', 'shipping_date_sk', 'customer_sk', 'product_sk', 'payment_method_sk',
                   'order_status_sk', 'location_sk']) AS key_name
)
SELECT k.key_name, count(u.key_name) AS row_count, count(u.key_name) - count(u.key) AS null_keys,
       count(DISTINCT u.key) AS distinct_keys,
       count(u.key) FILTER (t.n IS NULL) AS orphan_rows, count(u.key) FILTER (t.n > 1) AS ambiguous_rows
FROM key_names k
LEFT JOIN uses u ON u.key_name = k.key_name
LEFT JOIN (SELECT *, count(*) AS n FROM targets GROUP BY ALL) t ON t.key_name = u.key_name AND t.key = u.key
GROUP BY k.key_name
