-- Sets of products within at least 1% of the baskets, and at least ten.
WITH RECURSIVE bought AS {{ purchased_products }}, baskets AS (
    SELECT count(DISTINCT customer_id) AS n FROM bought
), held(customer_id, product_ids) AS (
    SELECT customer_id, [product_id] FROM bought
    QUALIFY count(*) OVER (PARTITION BY product_id) * 100 >= greatest((SELECT n FROM baskets), 1000)
    UNION ALL
    SELECT customer_id, list_append(product_ids, product_id)
    FROM held
    JOIN bought USING (customer_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) * 100 >= greatest((SELECT n FROM baskets), 1000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS customers,
       count(*) / (SELECT n FROM baskets) AS support
FROM held
WHERE len(product_ids) > 1
GROUP BY product_ids
