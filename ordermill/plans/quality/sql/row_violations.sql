-- Faulty raw rows: the suite on each row alone, and uniqueness over all of them.
WITH checked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS part, true AS is_order FROM {{ exported_orders }}
), failures AS (
    SELECT part, expectation || ':' || column_name AS label FROM {{ suite_report }} WHERE unexpected_count > 0
    UNION ALL
    SELECT part, 'unique:order_id' FROM checked QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
)
SELECT * EXCLUDE (part, is_order)
FROM checked
JOIN (SELECT part, list(label ORDER BY label) AS failed_checks FROM failures GROUP BY part) USING (part)
