-- The raw rows that cleaning removes.
SELECT * EXCLUDE (email, copy_rank, fault), CASE WHEN copy_rank > 1 THEN 'duplicate' ELSE fault END AS reason
FROM {{ ranked_copies }}
WHERE copy_rank > 1 OR fault IS NOT NULL
