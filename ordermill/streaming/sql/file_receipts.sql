-- What became of the lines of each delivered file.
SELECT file_name, count(a.line_no) AS accepted_lines, count(*) - 1 - count(a.line_no) AS rejected_lines,
       min(a.order_date) AS first_order_date, max(a.order_date) AS last_order_date
FROM order_csv_lines
LEFT JOIN {{ accepted_lines }} a USING (file_name, line_no)
GROUP BY file_name
