-- The delivered lines that do not load, with the reason.
SELECT file_name, line_no, line,
       CASE WHEN is_broken THEN 'structure' ELSE 'value' END AS reason,
       arg_min(name, place) FILTER (NOT fits) AS bad_column
FROM {{ delivered_cells }}
GROUP BY file_name, line_no, line, is_broken
HAVING is_broken OR NOT bool_and(fits)
