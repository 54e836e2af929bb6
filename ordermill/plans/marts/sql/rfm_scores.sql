-- Scores by the number of strictly worse customers.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY value_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM {{ customer_values }}
