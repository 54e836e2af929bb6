-- Each product's share of the popularity weights.
SELECT product_id, product_name, weight, weight / nullif(sum(weight) OVER (), 0) AS weight_share
FROM product_catalog
