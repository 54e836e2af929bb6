-- The overall verdict on both layers.
SELECT layer, bool_and(success) AS success, count(*) AS total, count(*) FILTER (NOT success) AS failed,
       coalesce(list_sort(list(expectation || ':' || column_name) FILTER (NOT success)), []) AS failures
FROM (SELECT 'raw' AS layer, * FROM {{ raw_report }} UNION ALL SELECT 'clean', * FROM {{ clean_report }})
GROUP BY layer
