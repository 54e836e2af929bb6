-- The status dimension.
SELECT DISTINCT status, sha256(status) AS order_status_sk FROM silver_orders WHERE status <> ''
