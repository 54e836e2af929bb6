-- The narrowest type of each column of each delivered file.
WITH cells AS (
    SELECT file_name, is_header, generate_subscripts(names, 1) AS position,
           unnest(names) AS column_name, unnest(fields) AS cell
    FROM {{ delivered_records }}
    WHERE fields IS NOT NULL
), filled AS (
    SELECT file_name, position, column_name, CASE WHEN NOT is_header THEN nullif(cell, '') END AS cell FROM cells
)
SELECT file_name, position::INT AS position, column_name, count(cell) AS filled_values,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INT)) FILTER (regexp_full_match(cell, '-?\d+')) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '-?\d+')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                 AND isfinite(try_cast(cell AS DOUBLE))) THEN 'double'
           WHEN count(try_cast(cell AS TIMESTAMP)) FILTER (
               regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
           ) THEN 'timestamp'
           ELSE 'string' END AS inferred_type
FROM filled
GROUP BY file_name, position, column_name
