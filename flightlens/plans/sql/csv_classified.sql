-- Lines of .csv members with their parse outcome: header, empty, malformed or data.
SELECT archive, member, line_no, line, text, header, n_columns,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN text = '' THEN 'empty'
            WHEN NOT regexp_full_match(text, '(?:[^",]|"[^"]*")*(?:,(?:[^",]|"[^"]*")*)*') THEN 'malformed'
            WHEN len(regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)) <> n_columns THEN 'malformed'
            ELSE 'data' END AS kind,
       list_transform(regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1),
                      lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS vals
FROM (SELECT l.*, h.header, len(h.header) AS n_columns
      FROM (SELECT archive, member, line_no, line, regexp_replace(line, '\r$', '') AS text
            FROM csv_lines WHERE member LIKE '%.csv') AS l
      LEFT JOIN (SELECT archive, member,
                        list_transform(regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:[^",]|"[^"]*")*),', 1),
                                       lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS header
                 FROM csv_lines WHERE member LIKE '%.csv' AND line_no = 1) AS h
        ON l.archive = h.archive AND l.member = h.member) AS joined
