-- A profile of every column of the raw and the stored orders. Rows of weight 0 give an empty table its lines.
WITH as_text AS (
    SELECT 'raw_orders' AS table_name, 1 AS weight, COLUMNS(*)::TEXT FROM raw_orders
    UNION ALL
    SELECT 'silver_orders', 1, COLUMNS(*)::TEXT FROM silver_orders
    UNION ALL BY NAME
    SELECT unnest(['raw_orders', 'silver_orders']) AS table_name, 0 AS weight
), counted AS (
    SELECT table_name, column_name, value, sum(weight)::BIGINT AS n,
           CASE WHEN NOT regexp_matches(column_name, '_id$|_date$|quantity|unit_price') THEN length(value) END AS size
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, weight))))
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(size)::INT AS min_length, max(size)::INT AS max_length
FROM counted
GROUP BY ALL
