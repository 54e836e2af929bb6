-- Rows and distinct keys of the seven tables.
SELECT 'fact_order' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM {{ fact_order }}
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_sk) FROM {{ dim_date }}
UNION ALL SELECT 'dim_order_status', count(*), count(DISTINCT order_status_sk) FROM {{ dim_order_status }}
UNION ALL SELECT 'dim_payment_method', count(*), count(DISTINCT payment_method_sk) FROM {{ dim_payment_method }}
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_sk) FROM {{ dim_product }}
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_sk) FROM {{ dim_customer }}
UNION ALL SELECT 'dim_location', count(*), count(DISTINCT location_sk) FROM {{ dim_location }}
