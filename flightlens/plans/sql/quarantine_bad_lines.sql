SELECT archive, member, line_no, 'malformed' AS reason, line FROM csv_classified WHERE kind = 'malformed'
UNION ALL
SELECT archive, member, line_no, 'missing_arrival_delay', line FROM csv_parsed WHERE arr_delay IS NULL
