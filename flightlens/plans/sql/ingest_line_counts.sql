SELECT c.archive, c.member,
       count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_header,
       count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE kind = 'data' AND p.arr_delay IS NULL) AS n_missing_arrival,
       count(*) FILTER (WHERE kind = 'data' AND p.arr_delay IS NOT NULL) AS n_kept,
       CAST(max(n_columns) AS INTEGER) AS n_columns
FROM csv_classified AS c
LEFT JOIN csv_parsed AS p ON c.archive = p.archive AND c.member = p.member AND c.line_no = p.line_no
GROUP BY c.archive, c.member
