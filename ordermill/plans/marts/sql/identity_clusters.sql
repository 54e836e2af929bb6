-- Customers that reach each other through shared addresses.
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, customer_email FROM silver_orders WHERE customer_id IS NOT NULL
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN uses ON uses.customer_id = reach.reached
    JOIN uses other ON other.customer_email = uses.customer_email
), clusters AS (
    SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY customer_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size, count(DISTINCT customer_email) AS cluster_emails
    FROM clusters
    JOIN uses USING (customer_id)
    GROUP BY cluster_id
)
SELECT customer_id, cluster_id, cluster_size, cluster_emails FROM clusters JOIN sizes USING (cluster_id)
