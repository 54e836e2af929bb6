-- Delivered lines with their unquoted fields, which are null unless they match the header's names.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
               [CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
                FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')]
           END AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM order_csv_lines
)
SELECT l.file_name, l.line_no, l.line, l.is_header, h.fields AS names,
       CASE WHEN len(l.fields) = len(h.fields) THEN l.fields END AS fields
FROM split l
JOIN split h ON h.file_name = l.file_name AND h.is_header
